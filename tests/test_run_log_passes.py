from linkscope.jobs.run_log_import import import_run_steps
from linkscope.storage import scratch
from tests.support import rows, write_files

# Synthetic run log.
LOG_LINES = [
    "filename,algo_type,loop_counter,command,end_of_command,accum,length",
    "g.txt,min,0,start,2024-03-05 12:00:00,0,0",
    "g.txt,min,1,ded_reduce,2024-03-05 12:00:02,0,1",
]


def test_import_scans_text_files_once(spark, tmp_path, monkeypatch, capsys):
    original_write = scratch._write
    monkeypatch.setattr(
        scratch, "_write", lambda df, *args: df.explain() or original_write(df, *args)
    )
    steps_df = import_run_steps(
        spark, write_files(tmp_path / "in", {"a.csv": LOG_LINES}), f"{tmp_path}/table"
    )
    assert capsys.readouterr().out.count("FileScan text") == 1
    assert rows(steps_df.select("step_no", "command")) == [
        (0, "start"),
        (1, "ded_reduce"),
    ]
