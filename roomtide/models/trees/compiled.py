"""Java UDFs for training, scoring and explaining forests.

Vectorized operations are inefficient for trees trained on a few hundred rows: most of the time is spent on
temporary arrays and empty bins. ``GrowForest.java`` trains the same trees with plain loops, and the other two
UDFs apply them without a round trip to Python. The UDFs are compiled on first use with the Spark driver's JDK
and distributed to the executors as a JAR.
"""

from __future__ import annotations

import logging
import shutil
import subprocess
import tempfile
import threading
from functools import cache
from pathlib import Path
from zipfile import ZipFile

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from roomtide.models.trees.forest import FOREST_SCHEMA
from roomtide.models.trees.histogram import (
    SAMPLING_HASH_RANGE,
    TrainingSet,
    compute_feature_bin_edges,
    draw_tree_subsamples,
)
from roomtide.models.trees.splits import MIN_GAIN, HistogramLayout
from roomtide.settings import TreeSettings

log = logging.getLogger(__name__)

GROW_FOREST = "roomtide_grow_forest"
SCORE_FOREST = "roomtide_score_forest"
EXPLAIN_FOREST = "roomtide_explain_forest"

# Maps each UDF name to its Java class and the schema of the structs it returns.
_FUNCTIONS = {
    SCORE_FOREST: ("ScoreForest", "prediction double, variants array<double>"),
    EXPLAIN_FOREST: ("ExplainForest", "base_value double, contributions array<double>"),
    GROW_FOREST: ("GrowForest", FOREST_SCHEMA),
}
_registration_lock = threading.Lock()


@cache
def _build_jar(java_home: str, class_path: str) -> str | None:
    """Compile the UDFs into a JAR and return its URI, or None if javac is missing or fails."""
    compiler = shutil.which("javac", path=f"{java_home}/bin")
    if compiler is None:
        log.warning(
            "There is no javac in %s, so trees are grown in Python, several times slower.",
            java_home,
        )
        return None
    build_dir = Path(tempfile.mkdtemp(prefix="roomtide-"))
    sources = Path(__file__).parent.glob("*.java")
    command = [
        compiler,
        "-proc:none",
        "--release",
        "17",
        "-cp",
        class_path,
        "-d",
        build_dir,
        *sources,
    ]
    result = subprocess.run(command, capture_output=True, text=True, check=False)
    if result.returncode:
        log.warning(
            "javac failed, so trees are grown in Python, several times slower: %s",
            result.stderr,
        )
        return None
    jar_path = build_dir / "roomtide-trees.jar"
    with ZipFile(jar_path, "w") as archive:
        for path in build_dir.rglob("*.class"):
            archive.write(path, path.relative_to(build_dir))
    return jar_path.as_uri()


def register_java_udfs(spark: SparkSession) -> bool:
    """Register the Java UDFs if they can be compiled, and return whether they are available in the session."""
    with _registration_lock:
        if spark.catalog.functionExists(GROW_FOREST):
            return True
        jar_uri = _build_jar(
            *map(spark._jvm.System.getProperty, ["java.home", "java.class.path"])
        )
        if jar_uri:
            spark.sql(f'ADD JAR "{jar_uri}"')
            for name, (java_class, schema) in _FUNCTIONS.items():
                spark.udf.registerJavaFunction(
                    name, f"roomtide.{java_class}", f"array<struct<{schema}>>"
                )
        return jar_uri is not None


def forest_to_udf_argument(trees: int) -> Column:
    """Combine the forest columns into the struct that ``Forest.java`` expects."""
    return F.struct(
        F.lit(trees),
        "intercept",
        "feature",
        "missing_right",
        "threshold",
        "value",
        "cover",
    )


def pack(data: TrainingSet, params: TreeSettings) -> bytes:
    """Serialize a model's settings, binned rows and subsampling inputs in the order ``GROW_FOREST`` reads them."""
    bin_edges = compute_feature_bin_edges(data, params.max_bins)
    layout = HistogramLayout([len(edges) for edges in bin_edges])
    multipliers, feature_masks = draw_tree_subsamples(data.seed, len(bin_edges), params)
    float_params = [
        params.learning_rate,
        params.min_child_weight,
        params.l2_penalty,
        params.max_delta_step,
    ]
    float_params += [
        np.exp(params.max_delta_step),
        params.row_share * SAMPLING_HASH_RANGE,
        MIN_GAIN,
        np.exp(data.intercept),
    ]
    sizes = [*data.x.shape, params.trees, params.max_depth, feature_masks[0].sum()]
    bins = layout.of_rows(data.x, bin_edges).T - layout.first[:, None]
    sections = [
        ("<f8", [float_params]),
        ("<i4", [sizes, layout.missing]),
        *(
            ("u1" if last_bin < 256 else "<i4", [feature_bins])
            for last_bin, feature_bins in zip(layout.missing - layout.first, bins)
        ),
        ("<i4", [data.ticket, multipliers]),
        ("<f8", [layout.limits(bin_edges), data.y, data.weight]),
        ("u1", [np.packbits(feature_masks, bitorder="little")]),
    ]
    return b"".join(
        np.asarray(array, dtype).tobytes()
        for dtype, arrays in sections
        for array in arrays
    )
