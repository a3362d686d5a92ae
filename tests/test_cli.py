import os

from logweave.__main__ import main


def test_text_jobs_run_on_folders(spark, scratch):
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "a.log"), "w") as file:  # made-up traffic lines
        file.write("1\t13900000001\tm\ti\t1\t1\t5\t7\t200\n1\t13900000001\tm\ti\t1\t1\t1\t2\t200\n")
    out = os.path.join(scratch, "totals")
    assert main(["job", "flow_sum_job", f"lines={logs}", f"out={out}"]) == 0
    assert [r["value"] for r in spark.read.text(out).collect()] == ["13900000001\t6\t9\t15"]


def test_jobs_refuse_existing_folders_and_report_failure(spark, scratch, capsys):
    logs, out = os.path.join(scratch, "logs"), os.path.join(scratch, "ranked")
    os.makedirs(logs)
    with open(os.path.join(logs, "part-0"), "w") as file:  # a made-up totals report
        file.write("139\t6\t9\t15\n138\t9\t6\t15\n137\t1\t1\t2\n")
    command = ["job", "flow_sorted_job", f"lines={logs}", f"out={out}"]
    assert [main(command), main(command), main([*command, "--overwrite"])] == [0, 1, 0]
    assert "flow_sorted_job" not in capsys.readouterr().err and main(["job", "flow_sorted_job", "lines=x"]) == 1
    assert [r["value"] for r in spark.read.text(out).collect()] == ["138\t9\t6\t15", "137\t1\t1\t2"]
