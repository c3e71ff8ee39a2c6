"""Message jobs, command-log and message streams, previews and user functions."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tessera.plans import commands, messages as m, user_jobs
from tessera.sources.tables import stream_folder
from tessera.streaming import commands as sc
from tessera.streaming import messages as sm

from conftest import duck_over
from helpers import assert_same


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _tokens(data_dir):
    out = []
    for r in pq.read_table(f"{data_dir}/topic_messages.parquet").to_pylist():
        v = r["msg_value"]
        if v is None:
            continue
        for i, w in enumerate(user_jobs.java_words(v.decode("utf-8"))):
            out.append((r["topic"], r["kafka_partition"], r["kafka_offset"], i, w))
    return out


def test_java_split_rule():
    # made-up values exercising the empty, all-space, doubled and trailing space cases
    assert user_jobs.java_words("") == [""]
    assert user_jobs.java_words("   ") == []
    assert user_jobs.java_words(" a  b ") == ["", "a", "", "b"]


def test_word_count_and_blanks(spark, data_dir, tmp_path):
    toks = _tokens(data_dir)
    got = {r.word: r.n for r in m.message_word_count(spark, data_dir).collect()}
    assert got == dict(Counter(t[4] for t in toks))
    rows = pq.read_table(f"{data_dir}/topic_messages.parquet").to_pylist()
    r = m.message_blank_count(spark, data_dir, str(tmp_path / "t")).collect()[0]
    assert r.messages == len(rows)
    assert r.null_values == sum(x["msg_value"] is None for x in rows)
    assert r.blank_values == sum(x["msg_value"] is not None and x["msg_value"].decode().strip(" ") == "" for x in rows)
    assert r.tokens == len(toks)


def test_key_activity(spark, data_dir):
    assert_same(m.message_key_activity(spark, data_dir), duck_over(data_dir, ["topic_messages"]), m.MESSAGE_KEY_ACTIVITY_SQL)


def _split(data_dir, table, folder, parts):
    t = pq.read_table(f"{data_dir}/{table}.parquet")
    n, step = t.num_rows, max(1, t.num_rows // parts)
    return [(folder / f"part-{i:03d}.parquet", t.slice(i * step, n if i == parts - 1 else step)) for i in range(parts)]


def test_tokenize_and_count_streams_restart(spark, small_dir, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    files = _split(small_dir, "topic_messages", src, 3)
    schema = spark.read.parquet(f"{small_dir}/topic_messages.parquet").schema
    out, ck = str(tmp_path / "tokens"), str(tmp_path / "ck")
    counter = sm.RunningWordCount(spark, str(tmp_path / "wc"))
    pq.write_table(files[0][1], files[0][0])
    sm.start_tokenize(stream_folder(spark, str(src), schema), out, ck).awaitTermination()
    counter.start(stream_folder(spark, str(src), schema, 1)).awaitTermination()
    for p, t in files[1:]:
        pq.write_table(t, p)
    sm.start_tokenize(stream_folder(spark, str(src), schema), out, ck).awaitTermination()
    counter.start(stream_folder(spark, str(src), schema, 1)).awaitTermination()
    toks = _tokens(small_dir)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == sorted(toks)
    assert {r.word: r.n for r in counter.current().collect()} == dict(Counter(t[4] for t in toks if t[4] != ""))


def test_kv_stream_matches_batch(spark, data_dir, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    files = _split(data_dir, "kv_commands", src, 4)
    schema = spark.read.parquet(f"{data_dir}/kv_commands.parquet").schema
    store = sc.StreamingStringStore(spark, str(tmp_path / "store"))
    for p, t in files[:2]:
        pq.write_table(t, p)
    store.start(stream_folder(spark, str(src), schema, 1)).awaitTermination()
    for p, t in files[2:]:
        pq.write_table(t, p)
    # replay one file's rows under a new name: copies change nothing
    pq.write_table(files[0][1], src / "replayed.parquet")
    store.start(stream_folder(spark, str(src), schema, 1)).awaitTermination()
    got = {r.key: r.value for r in store.current().collect()}
    assert got == {r.key: r.value for r in commands.latest_value(spark, data_dir).collect()}


def test_preview(spark, small_dir, tmp_path):
    prev = sm.stream_preview(spark, small_dir, str(tmp_path / "p"))
    rows = prev.collect()
    assert 0 < len(rows) <= 10
    keys = [(r.topic, r.kafka_partition, r.kafka_offset) for r in rows]
    all_keys = sorted((r["topic"], r["kafka_partition"], r["kafka_offset"])
                      for r in pq.read_table(f"{small_dir}/topic_messages.parquet").to_pylist())
    assert sorted(keys) == all_keys[: len(keys)]


def test_user_functions(spark, data_dir):
    toks = _tokens(data_dir)
    got = sorted(tuple(r) for r in user_jobs.message_words_by_function(spark, data_dir).collect())
    assert got == sorted(toks)
    from tessera.plans.people import people_scan_json
    want = {r.line_id: user_jobs.person_summary(r)[1] for r in people_scan_json(spark, data_dir).collect()}
    assert {r.line_id: r.summary for r in user_jobs.people_summaries(spark, data_dir).collect()} == want


def test_console_preview_runs(spark, small_dir, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    files = _split(small_dir, "topic_messages", src, 2)
    for p, t in files:
        pq.write_table(t, p)
    schema = spark.read.parquet(f"{small_dir}/topic_messages.parquet").schema
    stream = m.decoded(stream_folder(spark, str(src), schema, 1)).select("topic", "kafka_offset", "value")
    query = sm.start_console_preview(stream, rows=3)
    query.awaitTermination()
    assert query.lastProgress is not None and query.exception() is None
