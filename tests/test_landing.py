"""Round-trip tests for the payload archive and raw response files."""

import gzip
import os
from datetime import UTC, date

from coverline.feeds.sportsbook import parse_snapshots, extract_upcoming_events
from coverline.sources import landing
from coverline.sources.landing import (
    archive_payloads,
    read_archive,
    read_response_files,
)
from tests import building as b
from tests.comparing import collect_sorted_rows


def test_archive_is_lossless_and_deduplicates_payloads(spark, folder, tmp_path):
    # The bodies are synthetic edge cases.
    bodies = [None, "", ' {"a":\r\n"ñ \U0001f3c0\\n"}\n', "\x00\t<html>"]
    payloads = [
        b.make_payload(n, body, "odd/feed=1", 30 * n + 1e-7)
        for n, body in enumerate(bodies)
    ]
    payloads = [payload | {"date_from": date(2023, 1, 2)} for payload in payloads]
    archive_dir = str(tmp_path / "archive")
    archive_payloads(folder.rows("stats_payloads", payloads[:3] * 2), archive_dir)
    archive_payloads(folder.rows("stats_payloads", payloads[1:]), archive_dir)

    columns = "payload_id", "feed", "fetched_at", "date_from", "body"
    expected = [tuple(payload[name] for name in columns) for payload in payloads]
    assert collect_sorted_rows(read_archive(spark, archive_dir), *columns) == expected
    assert len(list((tmp_path / "archive").glob("feed=*/fetch_date=*"))) == 4


def test_response_files_preserve_bodies_verbatim(spark, folder, tmp_path):
    # The feed names and bodies are synthetic edge cases.
    body_by_feed = {
        None: '\ufeff{"a":\r\n"ñ \U0001f3c0"}\n',
        "sportsbook": "",
        "_odd/ ~%:.é+": "x",
        "": None,
    }
    payloads = [
        b.make_payload(-n, body, feed, n + 1e-7)
        for n, (feed, body) in enumerate(body_by_feed.items())
    ]
    payloads_df = folder.rows(
        "stats_payloads", [p | {"date_to": date(2023, 1, 2)} for p in payloads]
    )
    for _ in range(2):
        landing.write_response_files(
            payloads_df.union(payloads_df), str(tmp_path / "raw")
        )

    bodies = sorted(
        path.read_bytes().decode() for path in (tmp_path / "raw").rglob("*.json")
    )
    assert bodies == sorted(list(body_by_feed.values())[:3])
    actual_df = read_response_files(spark, str(tmp_path / "raw"))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        payloads_df.filter("body IS NOT NULL")
    )


def test_external_response_files_can_be_parsed(spark, tmp_path):
    response_path = tmp_path / "day" / "response.json"
    response_path.parent.mkdir()
    response_path.write_text(
        b.make_snapshot(1, [b.make_event_listing(7)], [])["body"].replace(",", ",\n")
    )
    mtime = b.fetch_time(1).replace(tzinfo=UTC).timestamp()
    os.utime(response_path, (mtime, mtime))

    events_df = extract_upcoming_events(
        parse_snapshots(read_response_files(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(events_df, "event_id", "fetched_at") == [
        (7, b.fetch_time(1))
    ]


def test_many_response_files_are_read_into_few_partitions(spark, folder, tmp_path):
    # The bodies are synthetic. The large ones make a task emit more than one batch.
    bodies = ["ñ" * 3_000_000 if n % 500 == 3 else str(n) for n in range(2000)]
    payloads_df = folder.rows(
        "stats_payloads", [b.make_payload(n, body) for n, body in enumerate(bodies)]
    )
    landing.write_response_files(payloads_df, str(tmp_path / "raw"))
    (tmp_path / "raw" / "2023-01-04" / ".draft").write_text("unfinished")

    actual_df = read_response_files(spark, str(tmp_path / "raw"))
    assert actual_df.rdd.getNumPartitions() <= max(
        8, spark.sparkContext.defaultParallelism
    )
    assert not [path for path in actual_df.inputFiles() if path.endswith(".json")]
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(payloads_df)


def test_external_file_is_read_alongside_saved_responses(spark, folder, tmp_path):
    raw_dir = tmp_path / "raw"
    landing.write_response_files(
        folder.rows("stats_payloads", [b.make_payload(1, "saved")]), str(raw_dir)
    )
    (raw_dir / "2023-01-04" / "loose.json.gz").write_bytes(gzip.compress(b"loose"))

    actual_df = read_response_files(spark, str(raw_dir), "scoreboard")
    assert collect_sorted_rows(actual_df, "feed", "body") == [
        (None, "saved"),
        ("scoreboard", "loose"),
    ]
