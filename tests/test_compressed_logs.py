from contextlib import ExitStack, suppress
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from linkscope.jobs.event_logs import recover_event_logs
from linkscope.sources.codecs import DECODERS, decompress_blocks
from linkscope.sources.event_logs import read_event_log, recorded_events
from tests.event_lines import job_end, job_start, task_end
from tests.support import rows

LOG_CHUNKS = [
    f"{job_start(job)}\n{task_end(job, 0)}\n{'-' * 999}\n{job_end(job, 2)}\n".encode()
    for job in range(3)
]


def compress_with_spark(spark, codec, chunks=LOG_CHUNKS):
    """Compress the chunks with Spark's JVM codec, flushing after each one."""
    conf = spark.sparkContext._jsc.sc().getConf()
    sink = spark._jvm.java.io.ByteArrayOutputStream()
    factory = getattr(
        getattr(spark._jvm.org.apache.spark.io, "CompressionCodec$"), "MODULE$"
    )
    stream = factory.createCodec(conf, codec).compressedContinuousOutputStream(sink)
    for chunk in chunks:
        stream.write(chunk)
        stream.flush()
    stream.close()
    return bytes(sink.toByteArray())


@pytest.mark.parametrize("codec", DECODERS)
def test_stream_truncated_at_any_offset_decompresses_to_prefix(spark, codec):
    data = compress_with_spark(spark, codec)
    text = b"".join(LOG_CHUNKS)
    undetected_truncations = 0
    assert b"".join(decompress_blocks(data + data, codec)) == text + text
    for length in range(len(data)):
        recovered = bytearray()
        with suppress(EOFError):
            for block in decompress_blocks(data[:length], codec):
                recovered += block
            undetected_truncations += 1
        assert text.startswith(recovered)
    assert undetected_truncations <= len(LOG_CHUNKS) + 1


@pytest.mark.parametrize("codec", DECODERS)
def test_corruption_other_than_truncation_raises(spark, codec):
    data = compress_with_spark(spark, codec)
    # Deliberately corrupted streams.
    for corrupted in (
        b"x" + data[1:],
        data + b"trailing rubbish",
        data[:30] + b"\xff" * 40 + data[70:],
    ):
        with pytest.raises(ValueError):
            b"".join(decompress_blocks(corrupted, codec)).decode()


def test_spark_logs_in_each_codec_match_uncompressed_log(spark, tmp_path):
    with ExitStack() as stack:
        for codec in (None, *DECODERS):
            stack.enter_context(
                recorded_events(spark, f"{tmp_path}/logs/{codec}", codec)
            )
        spark.range(100, numPartitions=30).groupBy("id").count().collect()
    summary = rows(recover_event_logs(spark, f"{tmp_path}/logs", f"{tmp_path}/out"))
    assert [row[1:3] for row in summary] == [
        (codec, False) for codec in (None, *DECODERS)
    ]
    assert {row[4:] for row in summary} == {summary[0][4:]} and summary[0][5] >= 30
    jobs = spark.read.parquet(f"{tmp_path}/out/jobs").drop("app_id")
    assert jobs.count() == 5 * jobs.distinct().count() > 0


def test_recovery_reports_truncated_files_and_keeps_complete_lines(spark, tmp_path):
    frames = [
        pa.compress(text, "zstd", asbytes=True)
        for text in (LOG_CHUNKS[0] + b'{"Ev', LOG_CHUNKS[1])
    ]
    logs = {
        "open.zstd.inprogress": frames[0] + frames[1][:-9],
        "lost.zstd": frames[0][:3],
        "eventlog_v2_rolled/events_1_rolled.lz4": compress_with_spark(
            spark, "lz4", LOG_CHUNKS[:1]
        ),
        "eventlog_v2_rolled/events_2_rolled.lz4": compress_with_spark(
            spark, "lz4", LOG_CHUNKS[1:]
        )[:-21],
        "unended.snappy": compress_with_spark(spark, "snappy", [LOG_CHUNKS[0][:-1]]),
    }
    for name, data in logs.items():
        Path(tmp_path, "logs", name).parent.mkdir(exist_ok=True)
        Path(tmp_path, "logs", name).write_bytes(data)
    assert rows(recover_event_logs(spark, f"{tmp_path}/logs", f"{tmp_path}/out")) == [
        ("lost", "zstd", True, 0, 0, 0, 0, 0),
        ("open", "zstd", True, 3, 1, 1, 2, -1),
        ("rolled", "lz4", True, 9, 3, 3, 6, -3),
        ("unended", "snappy", False, 3, 1, 1, 2, -1),
    ]
    truncated_files = spark.read.parquet(f"{tmp_path}/out/cut_files").selectExpr(
        "substring_index(uri, '/', -1)", "lines_saved"
    )
    assert rows(truncated_files) == [
        ("events_2_rolled.lz4", 8),
        ("lost.zstd", 0),
        ("open.zstd.inprogress", 4),
    ]

    Path(tmp_path, "logs/bad.lzf").write_bytes(b"ZV\x07 is no block")
    with pytest.raises(PySparkException, match="cannot decode the event log .*bad.lzf"):
        read_event_log(spark, f"{tmp_path}/logs").count()
