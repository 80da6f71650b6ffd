"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest. Pieces are
dealt into random groups of bounded size, and each group is packed on its own by
first-fit decreasing: the longest piece first, each into the first sequence with room.
A tournament tree over the free room of all sequences finds that one in logarithmic time.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.batches import bound_batches
from sheaf.llm.words import utf8
from sheaf.session import cut_lineage
from sheaf.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
GROUP_PIECES = 2_048
TOKENIZER_FILE = "word_bpe_49k.json"

ROWS_HELD = 1_000  # pieces a worker holds before it passes them on, at most 8 kB each
WORDS_KEPT = 300_000  # a worker remembers up to twice as many words, about 150 bytes each
PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order for the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Remembered(dict):
    """Values of a function by argument, computed when first asked for.

    ``renewed`` starts afresh but takes over what is asked for again, so frequent values stay.
    """

    def __init__(self, function: Callable, earlier: dict | None = None):
        self.function = function
        self.earlier = earlier or {}

    def __missing__(self, key):
        value = self.earlier.get(key)
        if value is None:
            value = self.function(key)
        self[key] = value
        return value

    def renewed(self) -> Remembered:
        self.earlier = {}
        return Remembered(self.function, self)


class WordTokenizer:
    """Token ids of whole texts, tokenizing each distinct word once.

    For tokenizers that drop white space and never join words across it, the ids of a
    text are the ids of its words in a row. New words go straight to the tokenizer's
    parts (normalizer, split pattern, byte-level model), which saves most of the cost of
    its general entry point. Ids are little-endian unsigned 16-bit.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError(f"{path} has more tokens than 16-bit ids can name")
        parts = json.loads(self.tokenizer.to_str())
        self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.marks = [token["content"] for token in parts["added_tokens"]]
        self.characters = byte_characters()
        printable = "".join(map(chr, range(0x21, 0x7F)))
        self.lowers = self.tokenizer.normalizer.normalize_str(printable) == printable.lower()
        self.words = Remembered(self.word_ids)
        self.pieces = Remembered(self.piece_ids)

    def piece_ids(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode("utf-8").decode("latin-1").translate(self.characters)
        return b"".join(token.id.to_bytes(2, "little") for token in self.tokenizer.model.tokenize(piece))

    def word_ids(self, data: bytes) -> bytes:
        """Ids of one word. It takes the general entry point if it holds a special token or white space
        other than ASCII, such as a no-break space, which separates words for the tokenizer only.
        """
        word = data.decode("utf-8")
        if word.split() != [word] or "<" in word and any(mark in word for mark in self.marks):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u2").tobytes()
        normal = word.lower() if self.lowers and word.isascii() else self.tokenizer.normalizer.normalize_str(word)
        return b"".join(map(self.pieces.__getitem__, self.split(normal)))

    def ids(self, text: str | None) -> bytes:
        if len(self.words) > WORDS_KEPT:
            self.words = self.words.renewed()
        if len(self.pieces) > WORDS_KEPT:
            self.pieces = self.pieces.renewed()
        return b"".join(map(self.words.__getitem__, utf8(text).split()))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks find its known words."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) as pieces of at most SEQUENCE_TOKENS ids.

    The ids end with END_OF_DOCUMENT, which is all that a missing or empty text has. Returns
    ``doc_id, start, length, doc_tokens, ids``; the ids as bytes, two for each, little-endian.
    Repeated rows give repeated pieces, an empty table gives none, other columns are ignored.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = END_OF_DOCUMENT.to_bytes(2, "little")
        names = [part.split()[0] for part in PIECE.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.ids(text) + end
                for at in range(0, len(ids), 2 * SEQUENCE_TOKENS):
                    piece = ids[at : at + 2 * SEQUENCE_TOKENS]
                    rows.append((doc_id, at // 2, len(piece) // 2, len(ids) // 2, piece))
                if len(rows) >= ROWS_HELD:
                    yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
                    rows = []
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECE)


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece. Equal lengths keep their order.

    ``tree[1]`` is the most free room of any sequence, ``tree[2i]`` and ``tree[2i + 1]``
    the most in either half below ``tree[i]``; the leaves are the sequences.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    tree = [room] * (2 * leaves)
    sequence = np.empty(len(lengths), "int64")
    offset = np.empty(len(lengths), "int64")
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] < length:
                node += 1
        sequence[piece] = node - leaves
        offset[piece] = room - tree[node]
        tree[node] -= length
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return sequence, offset


def pack(pieces: DataFrame, keep_ids: bool = True) -> DataFrame:
    """Place pieces (see :func:`token_pieces`) in sequences of SEQUENCE_TOKENS.

    Adds ``sequence_id``, ``offset`` and ``ids_crc32``, the checksum of the ids as unsigned 32-bit
    numbers. It and the ids, now an array of integers, are read back from the packed sequences.
    Each piece is placed once and sequences have no gaps. The pieces are written first, which
    fixes their random groups; the number of groups follows the number of pieces.
    """
    bound_batches(pieces.sparkSession)
    held = cut_lineage(pieces, "pieces")
    groups = max(1, -(-held.count() // GROUP_PIECES))
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))

    def pack_group(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        lengths = pieces["length"].to_numpy()
        sequence, offset = first_fit_decreasing(lengths, SEQUENCE_TOKENS)
        packed = np.zeros((sequence.max() + 1, SEQUENCE_TOKENS), "<u2")
        for s, at, n, ids in zip(sequence, offset, lengths, pieces.pop("ids")):
            packed[s, at : at + n] = np.frombuffer(ids, "<u2")
        placed = [packed[s, at : at + n] for s, at, n in zip(sequence, offset, lengths)]
        found = pieces.drop(columns="pack_group").assign(
            sequence_id=(int(key[0]) << 32) + sequence, offset=offset, ids_crc32=[zlib.crc32(ids.astype("<u4")) for ids in placed]
        )
        return found.assign(ids=placed) if keep_ids else found

    schema = ", ".join(f"{name} {kind}" for name, kind in held.dtypes if name != "ids")
    return (
        held.withColumn("pack_group", group)
        .groupBy("pack_group")
        .applyInPandas(pack_group, f"{schema}, sequence_id long, offset long, ids_crc32 long" + ", ids array<int>" * keep_ids)
    )


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's path in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    docs = read_table(spark, tables_dir, "documents")
    return pack(token_pieces(docs, tokenizer_file()), keep_ids=False)
