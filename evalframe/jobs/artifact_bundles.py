"""Pack each experiment's files into one portable ZIP bundle per stage, and load bundles for the next stage.

``pack`` commits the ``bundles`` folder along with these Parquet tables:

- ``sizes``: each bundle's member count and its uncompressed and compressed size in bytes
- ``left_out_files``: files that belong to no bundle or have no content
- ``incomplete_archives``: archives that post-tuning evaluation can't use, with their missing members

``load`` commits the ``members``, ``incomplete_archives`` and ``damaged_bundles`` tables.
"""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.sources import archives, bundles
from evalframe.sources.archives import FileNames
from evalframe.sources.folders import create_empty_file
from evalframe.sources.json_pieces import MAX_INLINE_BYTES
from evalframe.sources.store import Store

# Names of the handover files inside a bundle.
MEMBER_NAMES = FileNames(
    answers="baseline_answers_v2.json", base_summary="baseline_scores_v2.json"
)

_BUNDLES = "bundles"


@dataclass(frozen=True)
class Layout:
    """A mapping from source file names to ZIP member names for each bundle.

    An archive is complete if it has all members of the ``needed`` bundles.
    """

    members: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: stage_members(FileNames(), MEMBER_NAMES)
    )
    needed: tuple[str, ...] = ("baseline", "adapter")

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[A-Za-z0-9][\w-]*", bundle, re.ASCII)
            for bundle in self.members
        ):
            raise ValueError(
                "a bundle's name may hold ASCII letters and digits, and after the first also '_' and '-'"
            )

    def places(self, file_name_col: str) -> Column:
        """Look up a file's destinations as (``bundle``, ``member``) structs; null if it has none."""
        destinations = {}
        for bundle, file_to_member in self.members.items():
            for name, member in file_to_member.items():
                destinations.setdefault(name, []).append(
                    {"bundle": bundle, "member": member}
                )
        lookup = F.from_json(
            F.lit(json.dumps(destinations)),
            "map<string, array<struct<bundle: string, member: string>>>",
        )
        return F.try_element_at(lookup, file_name_col)


def stage_members(
    file_names: FileNames, member_names: FileNames
) -> dict[str, dict[str, str]]:
    """Build the file-to-member mapping for each of the three stage bundles."""
    return {
        "baseline": {
            file_names.answers: member_names.answers,
            file_names.base_summary: member_names.base_summary,
        },
        "adapter": {file_names.adapter: member_names.adapter},
        "post": {file_names.post_summary: member_names.post_summary},
    }


def pack(
    files: DataFrame | str,
    store: Store,
    layout: Layout = Layout(),
    row_bytes: int = MAX_INLINE_BYTES,
) -> DataFrame:
    """Pack an ``archive_files`` table or a folder of archives without parsing, and return the ``sizes`` table."""
    files, skipped_file_tables = archives.resolve_archive_files(
        store.spark, files, row_bytes
    )
    skip_reason = F.when(F.col("places").isNull(), "in_no_bundle").when(
        ~archives.has_content(files), "no_content"
    )
    routed = files.withColumn("places", layout.places("file_name")).withColumn(
        "reason", skip_reason
    )
    members = routed.filter(F.col("reason").isNull()).select(
        *files.columns, F.inline("places")
    )
    archive_members = routed.select(
        "archive_id", F.inline_outer(F.when(F.col("reason").isNull(), F.col("places")))
    )
    with store.commit() as commit:
        folder = f"{commit.path}/{_BUNDLES}"
        tables = {
            "sizes": bundles.write_bundles(members, folder),
            "left_out_files": routed.filter(F.col("reason").isNotNull()).select(
                "archive_id", "file_name", "reason"
            ),
            "incomplete_archives": _find_incomplete_archives(archive_members, layout),
        }
        create_empty_file(store.spark, f"{folder}/_SUCCESS")
        return commit.write_all(tables | skipped_file_tables)["sizes"]


def load(
    folder: str,
    store: Store,
    layout: Layout = Layout(),
    row_bytes: int = MAX_INLINE_BYTES,
) -> DataFrame:
    """Load a folder of bundles or the output of ``pack`` and return all members, flagged by archive completeness.

    A corrupt ZIP file yields no members and doesn't affect other bundles. A member larger than ``row_bytes`` has no
    ``content``; its ``address`` points to a temporary copy that exists until the application ends.
    """
    commits = Store(store.spark, folder).commits()
    bundle_rows = bundles.read_bundles(
        store.spark, f"{commits[-1].path}/{_BUNDLES}" if commits else folder, row_bytes
    )
    is_corrupt = F.col("problem").isNotNull()
    incomplete = _find_incomplete_archives(
        bundle_rows.filter(F.col("archive_id").isNotNull()), layout
    )
    members = (
        bundle_rows.filter(~is_corrupt)
        .join(incomplete, "archive_id", "left")
        .select(
            "archive_id",
            "bundle",
            "member",
            "n_bytes",
            "content",
            F.col("missing").isNull().alias("complete"),
            "address",
        )
    )
    tables = {
        "members": members,
        "incomplete_archives": incomplete,
        "damaged_bundles": bundle_rows.filter(is_corrupt).select(
            "archive_id", "bundle", "path", "problem"
        ),
    }
    return store.write_all(tables)["members"]


def as_archive_files(members: DataFrame) -> DataFrame:
    """Convert loaded members to the input schema of ``post_eval``, ignoring directory prefixes within a bundle."""
    file_name = F.substring_index("member", "/", -1).alias("file_name")
    files = members.select(
        "archive_id", file_name, "content", "address", F.col("n_bytes").alias("length")
    )
    # Deduplicate file names across an archive's bundles, keeping the largest file.
    largest_file = F.max(F.struct("length", "content", "address")).alias("file")
    return (
        files.groupBy("archive_id", "file_name")
        .agg(largest_file)
        .select("archive_id", "file_name", "file.*")
    )


def _find_incomplete_archives(members: DataFrame, layout: Layout) -> DataFrame:
    required = [
        f"{bundle}/{member}"
        for bundle in layout.needed
        for member in layout.members[bundle].values()
    ]
    member_path = F.concat("bundle", F.lit("/"), "member")
    missing = F.array_except(
        F.lit(required), F.collect_set(F.when(member_path.isin(required), member_path))
    )
    return (
        members.groupBy("archive_id")
        .agg(missing.alias("missing"))
        .filter(F.size("missing") > 0)
    )
