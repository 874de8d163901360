"""Artifact store for fitted models and derived tables.

Several outputs (scores, rankings, attributions, reports) derive from the
same fitted model.  Refitting a 100-tree ensemble for each of them would
repeat the most expensive step, so fitted artifacts are saved under the
shared checkpoint folder, keyed by a fingerprint of the input files (path,
size, modification time) and of every parameter that shapes the artifact.
A changed input or parameter yields a new key and a fresh fit.  An artifact
counts once it is complete, so a run that broke off while saving is repeated.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketworth.plans.outputs import commit, current_version, new_version, publish, read_current
from basketworth.session import _join, checkpoint_dir


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash of (path, length, modification time) of every file under ``paths``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            entries.append((path, -1, -1))
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return hashlib.sha256(json.dumps(sorted(entries)).encode()).hexdigest()[:20]


def artifact_key(kind: str, fingerprint: str, **params) -> str:
    blob = json.dumps({"kind": kind, "input": fingerprint, **params}, sort_keys=True, default=str)
    return f"{kind}-{hashlib.sha256(blob.encode()).hexdigest()[:20]}"


def store_root(spark: SparkSession) -> str:
    return _join(checkpoint_dir(spark), "basketworth-artifacts")


def cached_table(spark: SparkSession, key: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the stored table ``key`` or build, write and read it."""
    path = _join(store_root(spark), key)
    if read_current(spark, path) is None:
        publish(build(), path)
    return read_current(spark, path)


def save_model(spark: SparkSession, model, path: str) -> str:
    """Save a fitted model as a new version at ``path``; a save that breaks off leaves none."""
    version = _join(path, f"version-{new_version()}")
    model.save(version)
    commit(spark, version)
    return version


def cached_model(spark: SparkSession, key: str, fit: Callable[[], object], loader) -> object:
    """Load the stored model ``key`` or fit and save it."""
    path = _join(store_root(spark), key)
    version = current_version(spark, path)
    if version is None:
        model = fit()
        save_model(spark, model, path)
        return model
    return loader.load(version)
