"""Pack tokenized documents into fixed-length training sequences.

Bounded-space online packing: each task keeps a fixed number of open
sequences. A piece goes to the open sequence that it fills best; if none has
room, the fullest is emitted and a new one opened. What is still open at the
end of a partition is merged, so one sequence per partition is partly filled.
No rows are shuffled and memory does not depend on the size of the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.tokens import byte_level_encoder, vocabulary_file

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 256
END_OF_TEXT = 1
ID_BYTES = 4

PIECES = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Packer:
    """Places pieces ``(key, start, ids, document tokens)``; yields finished sequences as lists of pieces."""

    def __init__(self, size: int, open_sequences: int):
        self.size, self.limit = size * ID_BYTES, open_sequences
        self.open: list[list] = []  # [bytes free, pieces]

    def add(self, key, ids: bytes) -> Iterator[list[tuple]]:
        total = len(ids) // ID_BYTES
        for at in range(0, len(ids), self.size):
            piece = (key, at // ID_BYTES, ids[at:at + self.size], total)
            need = len(piece[2])
            if need == self.size:
                yield [piece]
                continue
            best = min((s for s in self.open if s[0] >= need), key=lambda s: s[0], default=None)
            if best is None:
                if len(self.open) == self.limit:
                    fullest = min(self.open, key=lambda s: s[0])
                    self.open.remove(fullest)
                    yield fullest[1]
                best = [self.size, []]
                self.open.append(best)
            best[0] -= need
            best[1].append(piece)
            if not best[0]:
                self.open.remove(best)
                yield best[1]

    def finish(self) -> Iterator[list[tuple]]:
        """Merge what is open: pieces in order, cut where a sequence is full."""
        room, merged = self.size, []
        for _, pieces in sorted(self.open, key=lambda s: s[0]):
            for key, start, ids, total in pieces:
                while ids:
                    head, ids = ids[:room], ids[room:]
                    merged.append((key, start, head, total))
                    start, room = start + len(head) // ID_BYTES, room - len(head)
                    if not room:
                        yield merged
                        room, merged = self.size, []
        if merged:
            yield merged


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
                   end_id: int = END_OF_TEXT) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence, and its ids.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` JSON file that every
    executor can read. ``ids`` holds little-endian unsigned 32-bit ids; every document
    ends with ``end_id``, so a null or empty text is that id alone. Documents
    longer than ``size`` are cut into full sequences and a rest. Rows with a
    null or repeated key are packed like any other. Other columns are ignored;
    an empty table gives an empty result.
    """
    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    kind = rows.schema[0].dataType.simpleString()
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches):
        encode, packer = byte_level_encoder(tokenizer), Packer(size, open_sequences)
        first = TaskContext.get().partitionId() << 40
        count = 0

        def table(sequences, key_type):
            nonlocal count
            columns = [[] for _ in range(7)]
            for pieces in sequences:
                offset = 0
                for k, start, ids, total in pieces:
                    n = len(ids) // ID_BYTES
                    for column, value in zip(columns, (k, start, n, ids, total, first + count, offset)):
                        column.append(value)
                    offset += n
                count += 1
            fields = [pa.field(key, key_type), *PIECES]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)],
                                              schema=pa.schema(fields))

        key_type = None
        for batch in batches:
            key_type = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield table((s for k, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                             for s in packer.add(k, encode(t) + end)), key_type)
        if key_type is not None:
            yield table(packer.finish(), key_type)

    return rows.mapInArrow(pack, f"`{key}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                 "sequence_id bigint, offset bigint")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document and describe each piece, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(docs, vocabulary_file("byte_bpe_50k.json"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
