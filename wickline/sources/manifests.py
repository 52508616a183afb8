"""Metadata for a table's committed writes, cached in one small file in the table directory.

Committed writes are immutable, so each is listed and counted only once rather than once per job.
The file is only a cache: missing entries are recomputed, and a corrupt manifest is rebuilt.
"""

import json
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from wickline.folders import read_text, write_text


@dataclass
class Manifest:
    """Directory listings (``names``) and partition row counts (``rows``), keyed by write name."""

    names: dict[str, list[str]] = field(default_factory=dict)
    rows: dict[str, dict[str, int]] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, table_dir: str) -> "Manifest":
        """Load a table's manifest, or return an empty one if it is missing or unreadable."""
        try:
            return cls(
                **json.loads(read_text(spark, f"{table_dir}/_manifest.json") or "{}")
            )
        except (ValueError, Py4JJavaError):
            return cls()

    def forget_all_but(self, retained_writes: set[str]) -> None:
        """Evict the cached listings of deleted write directories."""
        self.names = {
            write: names
            for write, names in self.names.items()
            if write in retained_writes
        }

    def save(self, spark: SparkSession, table_dir: str) -> None:
        """Write this manifest to the table directory."""
        write_text(spark, f"{table_dir}/_manifest.json", json.dumps(asdict(self)))
