"""What jobs write beside the rows they return: side outputs, tables by day, message keys and files."""

from __future__ import annotations

from collections import Counter, defaultdict

from eventlens.plans import joins, journeys
from eventlens.plans.text import file_word_count
from eventlens.sources.lines import topic_click_table
from eventlens.sources.tables import read_table
from eventlens.streaming.jobs import count_upserts


def test_reconciliation_writes_matches_and_warnings(spark, odd_root, tmp_path):
    rows = joins.payment_reconciliation(spark, odd_root, out_dir=str(tmp_path)).collect()
    matched = spark.read.parquet(f"{tmp_path}/matched").collect()
    warnings = spark.read.parquet(f"{tmp_path}/warnings").collect()
    assert matched and all(r.status == "matched" for r in matched)
    assert warnings and all(r.status != "matched" for r in warnings)
    assert Counter(rows) == Counter(matched + warnings)


def test_settlement_report_adds_up_the_reconciliation(spark, odd_root):
    times = {r.seq: r for r in read_table(spark, odd_root, "provider_payments").collect()}
    app = {r.seq: r.ts for r in read_table(spark, odd_root, "app_payments").collect()}
    want = defaultdict(list)
    for r in joins.payment_reconciliation(spark, odd_root).where("provider_seq IS NOT NULL").collect():
        event = times[r.provider_seq]
        want[event.ts // 86_400_000, event.platform].append(event.ts - app[r.app_seq] if r.app_seq is not None else None)
    got = joins.provider_settlement_report(spark, odd_root).collect()
    assert len(got) == len(want)
    for r in got:
        delays = want[(r.day.toordinal() - 719_163), r.platform]
        known = [d for d in delays if d is not None]
        assert (r.received, r.matched, r.app_missing) == (len(delays), len(known), len(delays) - len(known))
        assert r.avg_delay_ms == (sum(known) / len(known) if known else None)


def test_click_history_stays_the_same_when_run_again(spark, odd_root, tmp_path):
    run = lambda: Counter(journeys.clean_click_history(
        spark, odd_root, f"{tmp_path}/clicks", f"{tmp_path}/late").drop("ingest_ts").collect())
    first = run()
    assert run() == first
    clicks = read_table(spark, odd_root, "click_stream")
    assert spark.read.parquet(f"{tmp_path}/late").count() == clicks.where("ts IS NULL").count() > 0
    assert any(p.name.startswith("day=") for p in (tmp_path / "clicks").iterdir())


def test_null_and_empty_users_have_keys_of_their_own(spark):
    clicks = spark.createDataFrame([(None,), ("",), ("",), ("a,b",)], "user_name string")
    got = {bytes(r.key).decode(): bytes(r.value).decode() for r in count_upserts(clicks).collect()}
    assert got == {"": ",1", '""': '"",2', '"a,b"': '"a,b",1'}


def test_topic_records_are_split_at_every_comma(spark):
    values = ['"a, b,1', "a, b, 7 \r", ",,+5", "a,b", "a,b,c,1", "a,b,1.5", "a,b,99999999999999999999", "a\r,b,3", None]
    messages = spark.createDataFrame([(None, v.encode() if v is not None else None) for v in values], "key binary, value binary")
    rows, dead = topic_click_table(messages)
    assert {tuple(r) for r in rows.collect()} == {('"a', " b", 1), ("a", " b", 7), ("", "", 5), ("a\r", "b", 3)}
    assert dead.count() == len(values) - 4


def test_words_of_text_files(spark, tmp_path):
    (tmp_path / "one.txt").write_bytes(b"a  b\r\n\na\rb \r\n   \n")
    (tmp_path / "two.txt").write_bytes("é a\r\r\n".encode())
    got = {r.word: r["count"] for r in file_word_count(spark, str(tmp_path)).collect()}
    assert got == {"a": 1, "": 2, "b": 1, "a\rb": 1, "é": 1, "a\r": 1}
