"""SentencePiece ids of whole texts, and texts from ids.

No piece of the model has a space marker behind another character, so no piece
reaches from one marked word into the next.  A batch of texts is therefore cut
into marked words, each distinct one is segmented once, and the ids are joined
back by position.  The table of distinct words lives as long as its batch: a
table of the whole corpus would have to be shuffled back to every text, which
costs more than segmenting a common word again in the next batch.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tracklane.llm import storage, text_hash

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
SPACE = 0x20
SLICE_BYTES = 4_000_000


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


class Codec:
    """A SentencePiece model whose pieces keep to one marked word."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        crossing = [p for p in pieces if MARKER in p.lstrip(MARKER)]
        # a normalizer could also join or drop spaces; the texts would then not come back
        if crossing or self.model.decode(self.model.encode("  a  b ")) != "  a  b ":
            raise ValueError(f"pieces of {path} can cross words, so texts cannot be encoded word by word")
        self.marker = self.model.piece_to_id(MARKER)
        self.begin, self.end = self.model.bos_id(), self.model.eos_id()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """32-bit ids of every text between the begin and end ids; a missing text is empty."""
        out = []
        texts = pc.replace_substring(texts, MARKER, " ")  # the model takes both for a marker
        for a, b in text_hash.slices(texts, SLICE_BYTES):
            words, first = marked_words(texts.slice(a, b - a))
            table = words.dictionary_encode()
            distinct = table.dictionary.cast(pa.large_string()).to_pylist()
            ids = [x or [self.marker] for x in self.model.encode(distinct, num_threads=1)]
            ids = pa.array(ids, pa.list_(pa.uint32())).take(table.indices)
            ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()))[first]
            flat = ids.flatten().to_numpy()
            out += [np.concatenate([[self.begin], flat[i:j], [self.end]]).astype("<u4") for i, j in zip(ends, ends[1:])]
        return out

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.model.decode([x.tolist() for x in ids], num_threads=1) if ids else []


def marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All marked words of ``texts`` in a row, and each text's first word (one more entry than texts).

    A word is a run of spaces and what follows up to the next run.  Its first
    space is left out, as the model itself puts a marker before what it reads;
    the first word of a text keeps all its spaces for the same reason.
    """
    raw, starts = text_hash.text_buffer(texts)
    filled = starts[:-1][np.diff(starts) > 0]
    space = raw == SPACE
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[filled] = False
    after_start = filled[np.diff(np.append(filled, len(raw))) > 1] + 1
    cut[after_start] = space[after_start] & ~space[after_start - 1]
    begins = cut.copy()
    begins[filled] = True
    removed = np.append(0, np.cumsum(cut))
    at = np.flatnonzero(begins)
    offsets = np.append(at - removed[at], len(raw) - removed[-1])
    data = pa.py_buffer(raw[~cut].tobytes())
    words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets.astype(np.int64)), data])
    return words, np.searchsorted(at, starts)


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The process's model, kept from one task to the next."""
    return Codec(path)


def encode(text: Column | str, model: str) -> Column:
    """Ids of a text column as little-endian 32-bit numbers, begin and end ids included."""

    @F.arrow_udf(BinaryType())
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for x in codec(model).encode(texts)], pa.binary())

    return run(text)


def decode(ids: Column | str, model: str) -> Column:
    """The text of a column of such ids; missing ids give an empty text."""

    @F.arrow_udf(StringType())
    def run(rows: pa.Array) -> pa.Array:
        return pa.array(codec(model).decode([np.frombuffer(x or b"", "<u4") for x in rows.to_pylist()]), pa.string())

    return run(ids)


def round_trip(docs: DataFrame, model: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the ids of each text and the text they decode to.

    A missing text counts as empty and has only the begin and end ids.  Rows
    are independent: repeated ones are encoded alike.  Columns of ``docs``
    named like a result are replaced.
    """

    # one function for both: chained ones would encode every text a second time
    @F.arrow_udf(StructType([StructField("ids", BinaryType()), StructField("text", StringType())]))
    def run(texts: pa.Array) -> pa.Array:
        found = codec(model).encode(texts)
        packed = pa.array([x.tobytes() for x in found], pa.binary())
        return pa.StructArray.from_arrays([packed, pa.array(codec(model).decode(found), pa.string())], names=["ids", "text"])

    both = run(text)
    return docs.withColumns({ids: both["ids"], decoded: both["text"]})


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ids, and checksums of ids and decoded text, of every document."""
    docs = round_trip(storage.read(spark, folder, "documents").select("doc_id", "text"), model_path())
    return docs.select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
