"""The command line runs publish, the streaming job and the report end to end on local folders."""

from __future__ import annotations

import os

from airpair.__main__ import main
from airpair.sources.results import scan_result_files

from envelopes import at


def test_publish_stream_and_report(spark, scratch):
    feed = f"{scratch}/incoming/weather"
    os.makedirs(feed)
    os.makedirs(f"{scratch}/incoming/pm")
    with open(f"{feed}/a.jsonl", "w") as f:
        for t, temp in ((1, 10), (2, 20), (11, 30)):
            f.write(f'{{"sensor_id": "w-1", "timestamp": "{at(t)}", "temperature": {temp}, "humidity": 50}}\n')
        f.write("# made-up comment line\n")
    with open(f"{scratch}/incoming/pm/b.jsonl", "w") as f:
        for t, v in ((3, 5), (12, 7)):
            f.write(f'{{"sensor_id": "p-1", "timestamp": "{at(t)}", "pm2_5": {v}, "pm10": 9}}\n')
    main(["publish", "--input", f"{scratch}/incoming/weather", "--topic", "weather-sensors", "--envelope-path", f"{scratch}/env/w"])
    main(["publish", "--input", f"{scratch}/incoming/pm", "--topic", "particulate-matter", "--envelope-path", f"{scratch}/env/p"])
    assert spark.read.parquet(f"{scratch}/env/w").count() == 3
    main(["etl", "--envelope-path", f"{scratch}/env", "--output-path", f"{scratch}/out", "--checkpoint-path", f"{scratch}/ck",
          "--available-now", "--files-per-trigger", "10"])
    lines = scan_result_files(spark, [f"{scratch}/out", f"{scratch}/missing"])
    assert lines.where("line != ''").count() == 2
    main(["report", "--run", f"single={scratch}/out:4", "--run", f"none={scratch}/missing", "--output-csv", f"{scratch}/csv"])
    summary = {r.execution_name: r for r in spark.read.option("header", "true").csv(f"{scratch}/csv").collect()}
    assert summary["single"].output_records == "2" and summary["single"].throughput_records_per_second == "0.5"
    assert summary["none"].output_records == "0"
