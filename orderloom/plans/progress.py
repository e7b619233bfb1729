"""The progress checkpoint of a refresh, stored alongside its outputs."""

import json
import threading
from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from orderloom import filesystem
from orderloom.sources.csv_load import LoadReport


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at ``path``; no content is read."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count}:{digest}"


class RefreshProgress:
    """Tracks the completed refresh steps for one input, checkpointed as JSON after every step.

    A checkpoint is resumed only if it is incomplete and has the same input. Downstream consumers
    can check ``complete`` to see whether all outputs come from the same export.
    """

    def __init__(self, spark: SparkSession, path: str, input_id: str):
        self._spark = spark
        self._path = path
        self._input_id = input_id
        self._lock = threading.Lock()
        self.finished: list[str] = []
        self.load: LoadReport | None = None
        self.complete = False

        checkpoint = self._read()
        if checkpoint.get("input") == input_id and not checkpoint["complete"]:
            self.finished = checkpoint["finished"]
            self.load = checkpoint["load"] and LoadReport(**checkpoint["load"])

    def begin(self) -> None:
        """Record that outputs are about to be replaced; the old checkpoint is valid until then."""
        self._save()

    def finish_step(self, step: str, load: LoadReport | None = None) -> None:
        """Mark a step as completed, saving its report if it was the load step. Thread-safe."""
        with self._lock:
            self.finished.append(step)
            self.load = load or self.load
            self._save()

    def finish(self) -> None:
        """Record that all outputs are written, so that the next refresh starts from scratch."""
        self.complete = True
        self._save()

    def _read(self) -> dict:
        if not filesystem.exists(self._spark, self._path):
            return {}
        try:
            return json.loads(filesystem.read_text(self._spark, self._path))
        except ValueError:
            # An interrupted write truncated the checkpoint. Rerunning every step is always safe.
            return {}

    def _save(self) -> None:
        checkpoint = {
            "input": self._input_id,
            "load": self.load and asdict(self.load),
            "finished": self.finished,
            "complete": self.complete,
        }
        filesystem.write_text(self._spark, self._path, json.dumps(checkpoint, indent=2))
