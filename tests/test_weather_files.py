"""Weather files whose headers differ, and the report on them. The files are made up for the test."""

from __future__ import annotations

import os

from airshed.sources import weather_files


def test_files_are_aligned_and_reported(spark, scratch):
    files = {
        "2023/00722800001.csv": 'temp,name,date,extra\n50.5," Caf, ""E\\"" ",2023-01-02,1\n,,2023-01-03,2\n',
        "2024/00722800002.csv": "station_id,date,frshtt\n00722800009,2024-01-02,010000\n",
        "2024/none.csv": "",
        "2024/undated.csv": "station_id,temp\n1,2\n",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)
    rows, report = weather_files.read_station_years(spark, scratch)
    got = sorted((r.station_id, str(r.date), r.temp, r.frshtt) for r in rows.collect())
    assert got == [("00722800001", "2023-01-02", 50.5, None), ("00722800001", "2023-01-03", None, None), ("00722800009", "2024-01-02", None, "010000")]
    about = {os.path.basename(r.source_file): r for r in report.collect()}
    assert {k: r.status for k, r in about.items()} == {"00722800001.csv": "read", "00722800002.csv": "read", "none.csv": "empty", "undated.csv": "unusable"}
    assert about["00722800001.csv"].unknown == ["extra"] and "gust" in about["00722800001.csv"].absent
