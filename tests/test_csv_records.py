import csv
import io
import random

import pytest

from linkscope.sources import csv_records
from linkscope.sources.csv_records import read_records
from tests.support import rows


def make_edge_case_csv(seed):
    """Generate synthetic CSV text with well-formed records, a field spanning many input splits, and stray quotes."""
    rng, buffer = random.Random(seed), io.StringIO()
    writer = csv.writer(
        buffer, delimiter=";", lineterminator=rng.choice(["\n", "\r\n"])
    )
    for _ in range(60):
        writer.writerow(
            "".join(rng.choices('ab;""\n\ré ', k=rng.randrange(9)))
            for _ in range(rng.randint(1, 4))
        )
    writer.writerow(["long", "no quote in this line\n" * 40])
    buffer.write("".join(rng.choices('a;;""\n', k=500)))
    return buffer.getvalue() + 'x"\n'


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows", "broadcast_rows"),
    [(37, 3, 999), (400, 7, 0), (10**6, 999, 9)],
)
def test_records_match_stdlib_csv_reader(
    spark, tmp_path, configure, split_bytes, batch_rows, broadcast_rows
):
    texts = {f"{seed}.csv": make_edge_case_csv(seed) for seed in range(2)} | {
        "unended.csv": 'a;"b\nc"',
        "empty.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 12,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
            "spark.linkscope.broadcastRows": broadcast_rows,
        }
    )
    records = read_records(spark, str(tmp_path), ";")
    actual = rows(
        records.selectExpr("substring_index(uri, '/', -1)", "position.*", "cells")
    )
    assert [(name, cells) for name, _, _, cells in actual] == [
        (name, cells)
        for name in sorted(texts)
        for cells in csv.reader(io.StringIO(texts[name], newline=""), delimiter=";")
        if cells
    ]
    assert (
        len({split for name, split, _, _ in actual if name == "0.csv"})
        > 1000 // split_bytes
    )


def test_reader_applies_file_pattern_and_rejects_unterminated_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('1,"x,""y"""\n\n2,\n')
    (tmp_path / "b.txt").write_text('"never closed')
    assert rows(
        read_records(spark, str(tmp_path), file_pattern="*.csv").select("cells")
    ) == [
        (["1", 'x,"y"'],),
        (["2", ""],),
    ]
    with pytest.raises(ValueError, match="b.txt ends inside a quoted cell"):
        read_records(spark, str(tmp_path))


def test_reads_small_file_in_one_pass_and_flags_first_record(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_bytes(b'\n\r\n"two\nlines",x\n1,2\n3,4\n')
    scanned_counts = []
    original = csv_records._split_states
    monkeypatch.setattr(
        csv_records,
        "_split_states",
        lambda df: scanned_counts.append(df.count()) or original(df),
    )
    records = read_records(spark, str(tmp_path))
    assert scanned_counts == [0] and records.count() == 3
    assert rows(records.filter("may_be_first").select("cells")) == [
        (["two\nlines", "x"],)
    ]
