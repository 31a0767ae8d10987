"""Tests that streaming results are independent of batch size, order, restarts and crashes."""

import json
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from cartilha.jobs import JOBS
from cartilha.sources import files
from cartilha.sources.lake import Lake
from cartilha.sources.schemas import PUPIL_COLUMNS
from cartilha.streaming.compaction import compact_landed_files, stream_land_and_compact
from cartilha.streaming.feeds import Pacing, read_raw_stream
from cartilha.streaming.landing import (
    get_accepted_submissions,
    read_landed_submissions,
    stream_drop_redeliveries,
    stream_land_submissions,
    stream_landing_report,
)
from cartilha.streaming.live import stream_best_row_per_pupil, stream_live_indicator
from cartilha.streaming.publish import publish_state_events, replay_pupils_as_events
from cartilha.streaming.sessions import stream_school_sessions
from tests.comparison import (
    assert_matches_job_sql,
    assert_matches_sql,
    get_query_plan,
    to_sorted_tuples,
    run_sql,
)
from tests.tables import (
    OTHER_TOWN,
    TOWN,
    add_file,
    make_message,
    make_edge_case_tables,
    place,
    make_pupil,
    make_target_report,
    make_submission,
)

pytestmark = pytest.mark.side_by_side

STREAM_SOURCES = ("alunos_streaming", "mensagens_alunos")
ONE_FILE_PER_BATCH = Pacing(batch_files=1)
PUPIL_DIRECTORY_JOIN_SQL = "FROM alunos a JOIN silver_directory USING (id_municipio)"

RESUMABLE_JOBS = [
    "hybrid_indicator_refresh",
    "stream_arrival_delay",
    "stream_best_row_per_pupil",
    "stream_collection_progress",
    "stream_drop_redeliveries",
    "stream_hourly_submissions",
    "stream_land_submissions",
    "stream_live_indicator",
    "stream_rejected_messages",
    "stream_school_sessions",
]


@pytest.fixture(scope="module")
def doomed_sessions():
    """Yield a set of sessions whose streams fail between the second batch's write and commit."""
    failing_sessions = set()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, write_batch):
        def write_and_maybe_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and writer._spark in failing_sessions:
                raise InterruptedError

        return original_foreach_batch(writer, write_and_maybe_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
        yield failing_sessions


@pytest.mark.parametrize("job", RESUMABLE_JOBS)
def test_micro_batched_job_matches_reference_sql_after_crash_recovery(
    spark, raw_dir_with, lake_dir, doomed_sessions, job
):
    tables = make_edge_case_tables()
    raw_dir = raw_dir_with(
        **tables | {source: tables[source][0::3] for source in STREAM_SOURCES}
    )
    for source in STREAM_SOURCES:
        add_file(raw_dir, source, tables[source][1::3])
    doomed_sessions.add(spark)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        JOBS[job](spark, raw_dir, lake_dir, pacing=ONE_FILE_PER_BATCH)
    doomed_sessions.remove(spark)
    for source in STREAM_SOURCES:
        add_file(raw_dir, source, tables[source][2::3])
    assert_matches_job_sql(
        JOBS[job](spark, raw_dir, lake_dir, pacing=ONE_FILE_PER_BATCH), raw_dir, job
    )


def test_landing_is_incremental_and_partitioned_by_year(spark, raw_dir_with, lake_dir):
    raw_dir = raw_dir_with(mensagens_alunos=[make_message(1, make_submission())])
    assert to_sorted_tuples(stream_landing_report(spark, raw_dir, lake_dir)) == [
        (2024, 1, 1)
    ]
    mixed_messages = [
        make_message(2, make_submission(ano=2025)),
        make_message(1, make_submission()),
        make_message(3, "{"),
    ]
    add_file(raw_dir, "mensagens_alunos", mixed_messages)
    assert to_sorted_tuples(stream_landing_report(spark, raw_dir, lake_dir)) == [
        (2024, 2, 1),
        (2025, 1, 1),
    ]
    assert to_sorted_tuples(stream_landing_report(spark, raw_dir, lake_dir)) == [
        (2024, 2, 0),
        (2025, 1, 0),
    ]
    partition_dirs = Path(lake_dir, "bronze/alunos_streaming").iterdir()
    assert sorted(path.name for path in partition_dirs) == ["ano=2024", "ano=2025"]


def test_landing_does_not_shuffle(spark, odd_dir):
    messages_df = read_raw_stream(Lake(spark, odd_dir), "mensagens_alunos", Pacing())
    assert "Exchange" not in get_query_plan(get_accepted_submissions(messages_df))


def test_redelivery_deduplication_stores_only_ids_in_state(spark, odd_dir, lake_dir):
    # Use the same checkpoint file manager as a cluster.
    package = "org.apache.spark.sql.execution.streaming.checkpointing"
    manager_class = f"{package}.FileContextBasedCheckpointFileManager"
    spark.conf.set("spark.sql.streaming.checkpointFileManagerClass", manager_class)
    stream_drop_redeliveries(spark, odd_dir, lake_dir)
    state_df = spark.read.format("statestore").load(
        f"{lake_dir}/_progress/live/submissoes/checkpoint"
    )
    assert state_df.select("key.*").columns == ["id_mensagem"]
    assert "string" not in state_df.schema.simpleString()


@pytest.mark.parametrize("compacted", [7, 1000])
def test_files_respect_event_limit_and_compaction_preserves_rows(
    spark, odd_dir, lake_dir, compacted
):
    stage_stats = stream_land_and_compact(
        spark,
        odd_dir,
        lake_dir,
        compacted_events=compacted,
        pacing=Pacing(file_events=25),
    ).collect()
    assert (
        len({(row.ano, row.row_count, row.pupils) for row in stage_stats})
        == len(stage_stats) / 3
    )
    for row in stage_stats:
        assert row.largest_file <= (25 if row.stage == "landed" else compacted)
        assert row.stage == "landed" or row.file_count <= 2 * -(
            -row.row_count // compacted
        )
    landed_df = read_landed_submissions(Lake(spark, odd_dir, lake_dir))
    assert_matches_job_sql(landed_df, odd_dir, "stream_land_submissions")


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, odd_dir, lake_dir, monkeypatch
):
    def fail_before_final_rename(spark, source, target, move=files.move):
        if source.endswith("/ready"):
            raise InterruptedError
        move(spark, source, target)

    stream_land_submissions(spark, odd_dir, lake_dir, pacing=Pacing(file_events=10))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", fail_before_final_rename)
        compact_landed_files(Lake(spark, odd_dir, lake_dir), 1000)
    landed_df = stream_land_submissions(spark, odd_dir, lake_dir)
    assert_matches_job_sql(landed_df, odd_dir, "stream_land_submissions")


def test_landing_waits_for_new_files_until_idle_timeout(spark, raw_dir_with, lake_dir):
    raw_dir = raw_dir_with(mensagens_alunos=[make_message(1, make_submission("first"))])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_land_submissions,
            spark,
            raw_dir,
            lake_dir,
            pacing=Pacing(idle_timeout=3),
        )
        while not (
            future.done() or list(Path(lake_dir).glob("bronze/*/ano=*/*/*.parquet"))
        ):
            time.sleep(0.05)
        add_file(
            raw_dir, "mensagens_alunos", [make_message(2, make_submission("second"))]
        )
        assert to_sorted_tuples(future.result().select("id_aluno")) == [
            ("first",),
            ("second",),
        ]


def test_stream_can_start_before_first_submission_lands(spark, raw_dir_with, lake_dir):
    raw_dir = raw_dir_with()
    bronze_dir = f"{lake_dir}/bronze"
    stream_land_submissions(spark, raw_dir, lake_dir)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_best_row_per_pupil,
            spark,
            bronze_dir,
            lake_dir,
            pacing=Pacing(idle_timeout=600),
        )
        while not (
            future.done() or any(query.lastProgress for query in spark.streams.active)
        ):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            add_file(raw_dir, "mensagens_alunos", [make_message(1, make_submission())])
            stream_land_submissions(spark, raw_dir, lake_dir)
            query.processAllAvailable()
        finally:
            query.stop()
        assert to_sorted_tuples(future.result().select("ano", "id_municipio")) == [
            (2024, TOWN)
        ]


def test_higher_score_retracts_pupil_from_previous_municipality(
    spark, raw_dir_with, lake_dir
):
    raw_dir = raw_dir_with(
        alunos_streaming=[make_submission("1", "700")],
        meta_alfabetizacao_municipio=[
            make_target_report(2023, "Municipal", {2024: 60.0})
        ],
    )
    assert to_sorted_tuples(stream_live_indicator(spark, raw_dir, lake_dir)) == [
        (2024, TOWN, "3", 1, 0.0, 60.0, True)
    ]
    add_file(
        raw_dir,
        "alunos_streaming",
        [make_submission("1", "800", id_municipio=OTHER_TOWN)],
    )
    add_file(raw_dir, "alunos_streaming", [make_submission("1", "790")])
    assert to_sorted_tuples(
        stream_live_indicator(spark, raw_dir, lake_dir, pacing=ONE_FILE_PER_BATCH)
    ) == [(2024, OTHER_TOWN, "3", 1, 100.0, None, None)]


def test_late_event_merges_two_session_windows(spark, raw_dir_with, lake_dir):
    def make_submission_at(pupil_id, time_of_day):
        return make_submission(pupil_id, at=f"2024-10-21T{time_of_day}")

    def compute_sessions():
        sessions = to_sorted_tuples(
            stream_school_sessions(spark, raw_dir, lake_dir).drop("id_escola")
        )
        return [
            (str(start.time()), str(end.time()), *counts)
            for start, end, *counts in sessions
        ]

    rows = [
        make_submission_at("a", "08:00:00"),
        make_submission_at(None, "08:30:00"),
        make_submission_at("a", "09:00:01"),
    ]
    raw_dir = raw_dir_with(alunos_streaming=rows)
    assert compute_sessions() == [
        ("08:00:00", "08:30:00", 2, 1),
        ("09:00:01", "09:00:01", 1, 1),
    ]
    add_file(
        raw_dir, "alunos_streaming", [make_submission_at("b", "08:45:00"), rows[0]]
    )
    assert compute_sessions() == [("08:00:00", "09:00:01", 5, 2)]


def test_replayed_pupils_land_unchanged_and_exactly_once(spark, odd_dir, lake_dir):
    eligible_pupils_sql = (
        f"{PUPIL_DIRECTORY_JOIN_SQL} WHERE ano IS NOT NULL AND sigla_uf IS NOT NULL"
    )
    for _ in range(2):
        events_df = replay_pupils_as_events(spark, odd_dir, lake_dir)
    attributes_sql = (
        f"SELECT sigla_uf AS uf, ano::VARCHAR AS ano, id_aluno {eligible_pupils_sql}"
    )
    assert_matches_sql(events_df.drop("dados"), odd_dir, attributes_sql)
    landed_df = stream_land_submissions(spark, f"{lake_dir}/bronze", lake_dir)
    source_rows_sql = (
        f"SELECT a.*, '2025-12-01T08:00:00' AS ts_submissao {eligible_pupils_sql}"
    )
    assert_matches_sql(landed_df, odd_dir, source_rows_sql)


@pytest.mark.parametrize("limit", [20, 10_000])
def test_published_sample_is_drawn_from_eligible_rows(spark, odd_dir, limit):
    sql = f"SELECT a.* {PUPIL_DIRECTORY_JOIN_SQL} WHERE ano = 2024 AND sigla_uf = 'AC'"
    eligible = Counter(run_sql(odd_dir, sql).fetchall())
    sampled = Counter()
    for uf, year, payload in publish_state_events(
        spark, odd_dir, limit=limit
    ).collect():
        fields = json.loads(payload)
        assert (uf, year, len(fields)) == ("AC", "2024", 12)
        datetime.strptime(fields["ts_submissao"], "%Y-%m-%dT%H:%M:%S")
        sampled[tuple(fields[name] for name in PUPIL_COLUMNS)] += 1
    assert sampled <= eligible and sampled.total() == min(limit, eligible.total())


def test_streams_can_be_chained(spark, raw_dir_with, lake_dir):
    bronze_dir = f"{lake_dir}/bronze"
    for published_count, score in enumerate(("700", "800"), start=1):
        raw_dir = raw_dir_with(
            alunos=[make_pupil("1", score)], diretorio_municipio=[place()]
        )
        assert publish_state_events(spark, raw_dir, lake_dir).count() == 1
        assert (
            stream_land_submissions(spark, bronze_dir, lake_dir).count()
            == published_count
        )
        best_rows_df = stream_best_row_per_pupil(spark, bronze_dir, lake_dir)
        assert to_sorted_tuples(best_rows_df.select("ano", "proficiencia")) == [
            (2024, float(score))
        ]
    assert (
        len(
            {
                row.id_mensagem
                for row in stream_drop_redeliveries(spark, bronze_dir).collect()
            }
        )
        == 2
    )
