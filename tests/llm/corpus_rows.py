"""Small document tables with odd rows for the corpus operators."""

import random

# The extra columns have names that the operators use inside; they must not clash.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, rank long, rate double, copies int, `a.b` int"


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


def odd_texts():
    """Prose with copies, near copies, empty and missing texts, other alphabets and one long text."""
    rng = random.Random(3)
    texts = [sentence(rng, n) for n in (3, 4, 60, 80, 120, 200)]
    shared = sentence(rng, 40)
    texts += [f"{sentence(rng, 20)} {shared} {sentence(rng, 9)}", f"{shared}\n{sentence(rng, 30)}", shared]
    texts += [texts[4], texts[4].upper(), texts[5].replace("a", "A", 1), texts[5] + " end", "start " + texts[5]]
    texts += [None, None, "", " \t\n", "É Ünï 漢字 \x0b café", "x" * 300, "ab " * 200, sentence(rng, 20_000)]
    return texts


def documents(spark, texts, ids=None):
    ids = ids or range(10, 10 + len(texts))
    rows = [(i, t, "en", None if k % 5 == 4 else f"s{k % 3}", 0, "d", 1, 0.5, 7, 8) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """The odd texts, then one repeated row and one row without any value but its text."""
    texts = odd_texts()
    ids = [*range(10, 10 + len(texts)), 12, None]
    return documents(spark, [*texts, texts[2], texts[3]], ids)
