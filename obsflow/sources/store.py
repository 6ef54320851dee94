"""Load points into an external vector store.

A store is reached through a client with two calls: ``ensure_collection`` and
``upsert``, which replaces points with matching ids whole. Because of that, a
request whose answer was lost can simply be sent again. :class:`FolderStore` is
a client for a shared folder, for use where no store can be reached.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators.points import is_searchable
from obsflow.schemas import POINT_DDL, VECTOR_DIM
from obsflow.session import ship_library
from obsflow.sources.collection import CollectionMismatch

REQUEST_POINTS = 256
ATTEMPTS = 6
FIRST_WAIT_SECONDS = 0.5


class VectorStore(Protocol):
    def ensure_collection(self, name: str, dim: int, metric: str) -> None:
        """Create the collection if absent; refuse one with other settings."""

    def upsert(self, name: str, points: list[dict]) -> None:
        """Insert or replace points: ``id``, ``vector`` and ``payload``."""


def with_retries(request: Callable[[], None], attempts: int = ATTEMPTS, first_wait: float = FIRST_WAIT_SECONDS) -> None:
    """Send a request until it succeeds, waiting twice as long after each
    failure; the last failure is raised."""
    for attempt in range(attempts):
        try:
            return request()
        except CollectionMismatch:  # the same answer would come again
            raise
        except Exception:
            if attempt + 1 == attempts:
                raise
            time.sleep(first_wait * 2**attempt)


def load_store(
    points: DataFrame,
    connect: Callable[[], VectorStore],
    name: str,
    dim: int = VECTOR_DIM,
    metric: str = "cosine",
    request_points: int = REQUEST_POINTS,
    attempts: int = ATTEMPTS,
    first_wait: float = FIRST_WAIT_SECONDS,
) -> DataFrame:
    """Send every usable point to the store and return the ids of the others:
    points whose vector has not ``dim`` finite values and a non-zero norm.

    Each task connects once (``connect`` runs on the executors) and sends
    requests of at most ``request_points`` points. A request that still fails
    after its retries fails the job. The load can be run again at any time; it
    leaves the same content. A null payload is sent as it is.
    """
    ship_library(points.sparkSession)
    usable = F.coalesce(is_searchable(F.col("vector"), dim), F.lit(False))
    with_retries(lambda: connect().ensure_collection(name, dim, metric), attempts, first_wait)

    def send(batches):
        store, sent = connect(), 0
        for batch in batches:
            for start in range(0, len(batch), request_points):
                part = batch.iloc[start : start + request_points]
                request = [
                    {"id": int(i), "vector": vector.tolist(), "payload": None if text is None else json.loads(text)}
                    for i, vector, text in zip(part["id"], part["vector"], part["payload"])
                ]
                with_retries(lambda: store.upsert(name, request), attempts, first_wait)
                sent += len(request)
        yield pd.DataFrame({"sent": [sent]})

    payload = F.to_json("payload", {"ignoreNullFields": "false"}).alias("payload")
    wanted = points.filter(usable)
    sent = wanted.select("id", "vector", payload).mapInPandas(send, "sent bigint").agg(F.sum("sent")).first()[0] or 0
    if sent != wanted.count():
        raise RuntimeError(f"{sent} points were sent, not {wanted.count()}: the table changed during the load")
    return points.filter(~usable).select("id")


class FolderStore:
    """A vector store in a shared folder: each request adds one file, and of
    several points with one id the latest counts."""

    def __init__(self, uri: str):
        self.uri = uri.rstrip("/")

    def _folder(self, name: str):
        from pyarrow.fs import FileSystem

        files, root = FileSystem.from_uri(self.uri)
        files.create_dir(f"{root}/{name}/points", recursive=True)
        return files, f"{root}/{name}"

    def ensure_collection(self, name: str, dim: int, metric: str) -> None:
        from pyarrow.fs import FileType

        files, folder = self._folder(name)
        wanted = {"dimension": dim, "metric": metric}
        if files.get_file_info(f"{folder}/settings.json").type == FileType.NotFound:
            with files.open_output_stream(f"{folder}/settings.json") as out:
                out.write(json.dumps(wanted).encode())
        with files.open_input_stream(f"{folder}/settings.json") as stored:
            found = json.loads(stored.read())
        if found != wanted:
            raise CollectionMismatch(f"collection {name} has {found}, not {wanted}")

    def upsert(self, name: str, points: list[dict]) -> None:
        files, folder = self._folder(name)
        request = uuid.uuid4().hex
        written = time.time_ns()
        lines = "\n".join(json.dumps(point | {"written": written}) for point in points)
        with files.open_output_stream(f"{folder}/_{request}") as out:
            out.write(lines.encode())
        files.move(f"{folder}/_{request}", f"{folder}/points/{request}.json")  # readers see whole requests

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The collection's points, each id once."""
        stored = spark.read.schema(f"{POINT_DDL}, written BIGINT").json(f"{self.uri}/{name}/points")
        latest = stored.groupBy("id").agg(F.max_by(F.struct("vector", "payload"), "written").alias("point"))
        return latest.select("id", "point.vector", "point.payload")
