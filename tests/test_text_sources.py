"""Text files as input of the line parsers. The sensor lines are made up for the test."""

from tessera.plans.sensor_lines import good_readings
from tessera.sources.tables import read_text_lines, stream_text_lines
from tessera.streaming.sensors import read_alerts, start_alert_stream

FILES = {
    "a.txt": "PUMP1,3/10/14,1:01,9.5,1,2,3,80,4\nPUMP1,3/10/14,1:02,9.5,1,2,3,3,4\n\nshort,line\n",
    "b.txt": "PUMP2,3/11/14,23:59,1,1,1,1,4.5,1",
}


def test_text_files_are_parsed_in_batch_and_as_a_stream(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    for name, content in FILES.items():
        (folder / name).write_text(content)

    lines = read_text_lines(spark, str(folder))
    assert sorted((r.source_file, r.line) for r in lines.collect()) == sorted((n, x) for n, c in FILES.items() for x in c.splitlines())
    assert sorted(r.psi for r in good_readings(lines).collect()) == [3.0, 4.5, 80.0]

    stream = stream_text_lines(spark, str(folder), max_files_per_trigger=1)
    start_alert_stream(stream, str(tmp_path / "alerts"), str(tmp_path / "progress")).awaitTermination()
    assert sorted(r.psi for r in read_alerts(spark, str(tmp_path / "alerts")).collect()) == [3.0, 4.5]
