"""Hadoop SequenceFiles of (long key, bytes value) weather records."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

RAW_WEATHER = "record_key long, payload binary"
_BLOCK = 4096


def _blocks(records: Iterator[tuple[int, bytearray]]) -> Iterator[tuple[bytearray]]:
    """Many records at a time as one Arrow stream, which crosses to Spark as a single value."""
    for block in batched(records, _BLOCK):
        keys, payloads = zip(*block, strict=True)
        batch = pa.record_batch({"record_key": pa.array(keys, pa.int64()), "payload": pa.array(payloads, pa.binary())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write_batch(batch)
        yield (bytearray(sink.getvalue()),)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column("block"):
            yield from pa.ipc.open_stream(block.as_buffer())


def read_weather_sequence_files(spark: SparkSession, path: str) -> DataFrame:
    """Read SequenceFiles of LongWritable keys and BytesWritable payloads as a table.

    This is the one RDD step of the library: Spark SQL has no SequenceFile
    data source, so the files are read with the core API.  Records cross to the
    ``record_key``/``payload`` DataFrame in blocks.  Requires a classic
    (non-Connect) session.
    """
    rdd = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.BytesWritable"
    )
    return spark.createDataFrame(rdd.mapPartitions(_blocks), "block binary").mapInArrow(_unpacked, RAW_WEATHER)
