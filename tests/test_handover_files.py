"""Tests for large handover files and ZIP bundles. All data, including corrupt files, is synthetic."""

import json
import random
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from evalframe import cli
from evalframe.jobs import artifact_bundles, handover_export
from evalframe.sources import archives, json_pieces
from tests.support import make_df, collect_tuples
from tests.test_cli import JUDGE_ARGS, MODEL_ARGS
from tests.test_jobs import read_json_lines, runs

# Strings that can be mistaken for JSON syntax when a chunk starts inside them.
EDGE_CASE_STRINGS = [
    '"}, {"question": "',
    "\\",
    '\\\\"',
    "\\" * 9001,
    "], [",
    ",{",
    "gr\xfcn \N{WRENCH}",
    "",
    "\n",
]
BASELINE_FILE_NAMES = [archives.ANSWERS_FILE, archives.BASE_SUMMARY_FILE]


def random_files(rng):
    def make_case(idx):
        nested = [{"a": [{}, {}]}, {"b": rng.choice(EDGE_CASE_STRINGS)}]
        valid_case = {
            "idx": idx % 7,
            "question": rng.choice(EDGE_CASE_STRINGS),
            "scores": {"m": idx},
            "more": nested,
        }
        return rng.choice([valid_case] * 8 + [{}, None, [{}, {}], "text"])

    def to_json(value):
        return json.dumps(
            value, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    def make_cases():
        return [make_case(idx) for idx in range(rng.choice([0, 1, 12, 12]))]

    fields = [
        ("model", "early"),
        ("per_case", make_cases()),
        ("other", make_cases()),
        ("model", rng.choice([None, "m"])),
    ]
    fields += [
        ("metrics", {"m": {"n": 1}, "k": {"n": 2}}),
        ("per_case", rng.choice([make_cases(), make_cases(), 5])),
    ]
    summary = ", ".join(
        f'"{name}": {to_json(value)}' for name, value in rng.sample(fields, 5)
    )
    for name, text in zip(
        BASELINE_FILE_NAMES, [to_json(make_cases()), f"{{{summary}}}"]
    ):
        offset = rng.randrange(len(text))
        corrupt = (
            text[:offset] + rng.choice(['"', ",", "{", "]", ""]) + text[offset + 1 :]
        )
        yield name, rng.choice(
            [text] * 6
            + [corrupt, corrupt, text[:-1], f"{text}, {text}", '[, {"a": 1}]']
        )


@pytest.mark.parametrize("piece_bytes", [37, 1000])
def test_chunked_read_matches_whole_file_read(spark, tmp_path, piece_bytes):
    rng = random.Random(piece_bytes)
    folder = tmp_path / "with space"
    for archive_id in range(40):
        (folder / str(archive_id)).mkdir(parents=True)
        for name, text in random_files(rng):
            (folder / str(archive_id) / name).write_text(text, encoding="utf-8")
    whole_file_df = archives.parse_files(
        archives.read_archive_folders(spark, str(folder)), BASELINE_FILE_NAMES
    )
    chunked_df = archives.parse_files(
        archives.locate_files(spark, str(folder), 20), BASELINE_FILE_NAMES, piece_bytes
    )
    assert collect_tuples(chunked_df) == collect_tuples(whole_file_df)
    assert 10 < archives.unreadable_files(whole_file_df).count() < 50


def test_large_run_is_written_and_read_in_parallel_as_single_json_document(
    spark, store
):
    cases = [(1, 3 * idx, 0, f"q{idx}", "a", "b") for idx in range(-500, 500)] + [
        (2, 7, 0, "small")
    ]
    scores = [(idx, 1, "base", 3 * idx, "m", idx / 1000) for idx in range(500)]
    inputs = (
        runs({}, {"run_id": 2}),
        make_df("baseline_answers", cases),
        make_df("metric_scores", scores),
    )

    def export_files(part_cases):
        handover_export.run(*inputs, store, part_cases=part_cases)
        folder = Path(store.latest().path, "archives")
        return {
            str(path.relative_to(folder)): path.read_bytes()
            for path in folder.glob("*/*")
        }

    multipart = export_files(64)
    assert multipart == export_files(1000) and len(multipart) == 4
    assert [
        case["idx"]
        for case in json.loads(multipart["1/baseline_scores.json"])["per_case"]
    ] == [*range(1000)]
    large_files_df = archives.locate_files(
        spark, f"{store.latest().path}/archives", 5000
    ).filter("address IS NOT NULL")
    member = F.when(F.col("file_name") == archives.BASE_SUMMARY_FILE, "per_case")
    chunks_df = json_pieces.split_files(
        large_files_df.withColumn("member", member), 5000
    )
    sizes, partition_ids = zip(
        *collect_tuples(
            chunks_df.select(F.col("end") - F.col("start"), F.spark_partition_id())
        )
    )
    assert max(sizes) < 5200 and len(set(partition_ids)) > 1


FILES = [
    (
        1,
        "baseline_answers.json",
        '[{"question": "Check pump", "expected_answer": "pump"}]\r\n',
    ),
    (1, "baseline_scores.json", '{"model": "é\xe9"}'),
    (1, "adapter_config.json", ""),
    (1, "notes.json", "{}"),
    (2, "baseline_answers.json", "[cut"),
    (2, "baseline_scores.json", None),
    (3, "Adapter_Config.json", "{}"),
]


def test_pack_writes_reproducible_zip_files_and_reports(store):
    def pack_bundles(rows):
        sizes = collect_tuples(
            artifact_bundles.pack(make_df("archive_files", rows), store)
        )
        return sizes, [
            path.read_bytes()
            for path in sorted(Path(store.latest().path).rglob("*.zip"))
        ]

    sizes, contents = pack_bundles(FILES)
    assert pack_bundles(FILES[::-1] + FILES[:1]) == (sizes, contents)
    assert [size[:4] for size in sizes] == [
        (1, "adapter", 1, 0),
        (1, "baseline", 2, 57 + 18),
        (2, "baseline", 1, 4),
    ]
    assert [size[4] for size in sizes] == list(map(len, contents))
    commit = store.latest()
    with zipfile.ZipFile(f"{commit.path}/bundles/1/baseline.zip") as bundle:
        members = {name: bundle.read(name).decode() for name in bundle.namelist()}
    assert members == {
        "baseline_answers_v2.json": FILES[0][2],
        "baseline_scores_v2.json": FILES[1][2],
    }
    excluded = collect_tuples(commit.read("left_out_files"), "archive_id", "reason")
    assert excluded == [(1, "in_no_bundle"), (2, "no_content"), (3, "in_no_bundle")]
    assert collect_tuples(
        commit.read("incomplete_archives").select("archive_id", F.size("missing"))
    ) == [(2, 2), (3, 3)]


def test_corrupt_bundle_is_quarantined_without_affecting_others(store):
    rows = [
        (archive_id, name, name * 99)
        for archive_id in range(5)
        for name in archives.FileNames()
    ]
    artifact_bundles.pack(make_df("archive_files", rows), store / "packed")
    folder = Path((store / "packed").latest().path, "bundles")
    valid_zip = (folder / "0" / "baseline.zip").read_bytes()
    for archive_id, content in enumerate(
        [b"", valid_zip[:-30], valid_zip[:70] + b"???" + valid_zip[73:]], start=1
    ):
        (folder / str(archive_id) / "baseline.zip").write_bytes(content)
    (folder / "stray.zip").write_bytes(valid_zip)
    members_df = artifact_bundles.load(str(folder), store)
    counts = collect_tuples(members_df.groupBy("archive_id", "complete").count())
    assert counts == [
        (0, True, 4),
        (1, False, 2),
        (2, False, 2),
        (3, False, 2),
        (4, True, 4),
    ]
    quarantined = collect_tuples(
        store.latest().read("damaged_bundles"), "archive_id", "bundle"
    )
    assert quarantined == [
        (None, "stray"),
        (1, "baseline"),
        (2, "baseline"),
        (3, "baseline"),
    ]
    assert collect_tuples(store.latest().read("incomplete_archives"), "archive_id") == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.fixture
def archive_folder(tmp_path):
    for archive_id, name, content in [*FILES[:2], (1, archives.ADAPTER_FILE, "{}")]:
        (tmp_path / "archives" / str(archive_id)).mkdir(parents=True, exist_ok=True)
        (tmp_path / "archives" / str(archive_id) / name).write_bytes(content.encode())
    return str(tmp_path / "archives")


def test_bundle_members_over_row_size_limit_are_streamed(archive_folder, store):
    artifact_bundles.pack(archive_folder, store / "packed", row_bytes=20)
    members_df = artifact_bundles.load((store / "packed").path, store, row_bytes=20)
    assert collect_tuples(
        members_df.filter("content IS NULL"), "member", "n_bytes"
    ) == [("baseline_answers_v2.json", 57)]
    files_df = archives.normalise_file_names(
        artifact_bundles.as_archive_files(members_df), artifact_bundles.MEMBER_NAMES
    )
    assert collect_tuples(
        archives.extract_answer_cases(
            archives.parse_files(files_df, BASELINE_FILE_NAMES)
        ),
        "question",
    ) == [("Check pump",)]


@pytest.mark.parametrize(
    "names",
    [[], ["--answers-file", "said.json", "--scores-file", "baseline_answers.json"]],
)
def test_post_eval_reads_bundles_with_default_or_custom_member_names(
    archive_folder, store, names
):
    bundles_path = (store / "packed").path
    cli.main(
        ["bundle-pack", "--archives", archive_folder, "--output", bundles_path, *names]
    )
    cli.main(
        [
            "post-eval",
            "--bundles",
            bundles_path,
            "--output",
            store.path,
            *MODEL_ARGS,
            *JUDGE_ARGS,
            *names,
        ]
    )
    assert [
        report["verdict"] for report in read_json_lines(store, "delta_reports")
    ] == ["SIGNIFICANT IMPROVEMENT"]


def test_large_file_is_read_in_chunks_under_5_mb(spark, tmp_path):
    path = tmp_path / "1" / archives.ANSWERS_FILE
    path.parent.mkdir()
    path.write_text(
        json.dumps(
            [{"question": str(idx), "context": "word " * 2000} for idx in range(1200)],
            indent=2,
        )
    )
    files_df = archives.locate_files(spark, str(tmp_path))
    assert collect_tuples(files_df, "content", "length") == [
        (None, path.stat().st_size)
    ]
    chunks_df = json_pieces.split_files(
        files_df.selectExpr("address", "length", "string(NULL) AS member")
    )
    assert (
        max(end - start for start, end in collect_tuples(chunks_df, "start", "end"))
        < 5 * 10**6
    )
    answers_df = archives.extract_raw_answers(
        archives.parse_files(files_df, cases_of=BASELINE_FILE_NAMES)
    )
    assert collect_tuples(answers_df, "idx", "question") == [
        (idx, str(idx)) for idx in range(1200)
    ]
