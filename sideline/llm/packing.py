"""Packing tokenised documents into sequences that never cross a document.

A document's tokens are cut into whole sequences of the greatest length and then into
the powers of two that add up to the rest. Every piece is a sequence of its own, so
nothing is padded and no sequence mixes documents. Sequences of equal length form a
bucket: their ids follow each other, and a batch drawn from one bucket is rectangular.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sideline.llm.words import tidy

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2
ENCODED_TOGETHER = 1 << 14
# A sequence id holds its bucket, its task and its place in the two.
_BUCKET_BITS, _TASK_BITS = 58, 35


def read_tokenizer(path: str | None = None) -> str:
    """The definition of a tokenizer that drops white space. ``path`` defaults to
    ``TOKENIZER_FILE`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _words_to_ids(words: pa.Array, tokenizer: Tokenizer, end_id: int) -> pa.ListArray:
    """The ids of each word, and last a list of ``end_id`` alone. What the tokenizer
    returns is many times larger than the ids, so it is asked for few words at a time."""
    ids, sizes = [], [[0]]
    for start in range(0, len(words), ENCODED_TOGETHER):
        found = [e.ids for e in tokenizer.encode_batch_fast(words.slice(start, ENCODED_TOGETHER).to_pylist(), add_special_tokens=False)]
        sizes.append(np.fromiter(map(len, found), dtype=np.int32, count=len(found)))
        ids.append(np.fromiter(chain.from_iterable(found), dtype=np.int32))
    begins = np.cumsum(np.concatenate([*sizes, [1]]), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(begins), pa.array(np.concatenate([*ids, [end_id]]).astype(np.int32)))


def token_ids(texts: pa.Array, tokenizer: Tokenizer, end_id: int) -> tuple[pa.Array, np.ndarray]:
    """The ids of all texts, each closed by ``end_id``, and where each text begins.

    White space has no token and parts words, so each distinct word is tokenised once."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, ends = lists.flatten().dictionary_encode(), lists.offsets.to_numpy()[1:]
    # The closing id is one more word after those of each text.
    place = pa.array(np.insert(words.indices.to_numpy(), ends, len(words.dictionary)))
    found = _words_to_ids(words.dictionary, tokenizer, end_id).take(place)
    begins = found.offsets.to_numpy()[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]
    return found.flatten(), begins.astype(np.int64)


def cut(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the pieces of documents with so many ``tokens``, and the document
    of each: pieces of ``longest``, then descending powers of two."""
    powers = longest >> np.arange(longest.bit_length())
    pieces = (tokens[:, None] & powers) > 0
    pieces = np.column_stack([tokens // longest, pieces[:, 1:]])
    owner, power = np.indices(pieces.shape)
    times = pieces.ravel()
    return np.repeat(powers[power.ravel()], times), np.repeat(owner.ravel(), times)


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", longest: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of each row of ``docs``: the id, ``start`` (the document's
    tokens before it), ``length``, ``tokens``, ``doc_tokens`` (of the whole document),
    ``sequence_id`` and ``offset`` (the piece's place in its sequence, always 0).

    ``tokenizer`` is the text of a definition, as ``read_tokenizer`` gives it; ``longest``
    is a power of two. Every document ends with ``end_id``, so a null, empty or blank text
    is one piece of one token. Strings of special tokens in a text are ordinary text. Rows
    that share an id, or have none, are documents of their own. Other columns are ignored.
    Sequence ids depend on how ``docs`` is dealt to tasks: write the result before using
    them twice."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"sequence length {longest} is not a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = Tokenizer.from_str(tokenizer)
        model.encode_special_tokens = True
        task, made = TaskContext.get().partitionId(), np.zeros(longest.bit_length(), dtype=np.int64)
        for batch in batches:
            ids, begins = token_ids(batch["text"], model, end_id)
            tokens = np.diff(begins)
            lengths, owner = cut(tokens, longest)
            stops = np.cumsum(lengths)
            bucket = np.log2(lengths).astype(np.int64)
            sequence = (bucket << _BUCKET_BITS) | (task << _TASK_BITS)
            for b in range(len(made)):
                mine = np.flatnonzero(bucket == b)
                sequence[mine] += made[b] + np.arange(len(mine))
                made[b] += len(mine)
            pieces = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], stops]), pa.int32()), ids)
            columns = {
                "id": batch["id"].take(pa.array(owner)), "start": stops - lengths - begins[owner], "length": lengths,
                "tokens": pieces, "doc_tokens": tokens[owner], "sequence_id": sequence,
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    packed = rows.mapInArrow(tidy(run), f"id {id_type}, start long, length long, tokens array<int>, doc_tokens long, sequence_id long")
    return packed.withColumnRenamed("id", id_col).withColumn("offset", F.lit(0).cast("long"))
