"""Encode a task's inputs as a feature vector using statistics from the training data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.quantiles import as_float, exact_percentiles
from wardlens.operators.reshape import explode_entries
from wardlens.session import run_concurrently
from wardlens.sources.tables import literal_table
from wardlens.tasks import Task

FEATURES = "_features"

# Wider aggregations generate too much code to compile. Each scan reads only its own columns.
INPUTS_PER_SCAN = 7


@dataclass(frozen=True)
class Scaling:
    """Parameters to impute nulls with ``fill_value``, then apply ``(value - center) / scale``."""

    fill_value: float
    center: float
    scale: float


@dataclass(frozen=True)
class Encoder:
    """A fitted pipeline that adds the ``FEATURES`` vector, along with its feature names."""

    pipeline: PipelineModel
    scalings: Mapping[str, Scaling]
    names: tuple[str, ...]


def fit_encoder(df: DataFrame, task: Task) -> Encoder:
    """Fit median imputation, standardization and one-hot encoding on ``df`` only.

    Each category gets an indicator named ``input=value``; unseen values encode as all zeros.
    Only built-in Spark stages are used, so a saved model loads without this library.
    """
    scalings = _fit_scalings(df, task)
    scaled_cols = scaled_input_columns(task)
    text_cols, index_cols, indicator_cols = (
        [f"_{step}_{name}" for name in task.categorical]
        for step in ("text", "index", "indicators")
    )
    exprs = [
        f"(coalesce({name}, {s.fill_value!r}D) - ({s.center!r}D)) / {s.scale!r}D AS {column}"
        for (name, s), column in zip(scalings.items(), scaled_cols)
    ]
    exprs += [
        f"concat('{name}=', {name}) AS {t}"
        for name, t in zip(task.categorical, text_cols)
    ]
    # StringIndexer maps unseen values to an extra last index, which OneHotEncoder drops.
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__"),
        StringIndexer(
            inputCols=text_cols,
            outputCols=index_cols,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=indicator_cols, dropLast=True),
        VectorAssembler(inputCols=scaled_cols + indicator_cols, outputCol=FEATURES),
    ]
    pipeline = Pipeline(stages=stages).fit(_distinct_category_rows(df, task))
    categories = [name for names in pipeline.stages[1].labelsArray for name in names]
    return Encoder(pipeline, scalings, (*scalings, *categories))


def encode_compact_inputs(df: DataFrame, pipeline: PipelineModel) -> DataFrame:
    """Add :func:`compact_input_columns` by running only the scaling and indexing stages.

    The pipeline must start with an encoder. These columns hold the same information as the feature
    vector, but their number doesn't grow with cardinality.
    """
    return PipelineModel(pipeline.stages[:2]).transform(df)


def scaled_input_columns(task: Task) -> list[str]:
    """Return the names of the imputed and scaled numeric columns."""
    return [f"_scaled_{name}" for name in task.numeric]


def compact_input_columns(task: Task) -> list[str]:
    """Return the scaled numeric column names, followed by the category index column names."""
    return [
        *scaled_input_columns(task),
        *(f"_index_{name}" for name in task.categorical),
    ]


def category_sizes(pipeline: PipelineModel) -> list[int]:
    """Return each categorical input's cardinality, which is also its index for unseen values."""
    return [len(names) for names in pipeline.stages[1].labelsArray]


def category_values(pipeline: PipelineModel) -> list[list[str]]:
    """Return each categorical input's values in one-hot encoding order."""
    return [
        [name.partition("=")[2] for name in names]
        for names in pipeline.stages[1].labelsArray
    ]


def describe_encoding(encoder: Encoder, test_df: DataFrame) -> DataFrame:
    """Return each encoded feature's test-set mean and, if numeric, its scaling parameters."""
    scalings = {name: asdict(scaling) for name, scaling in encoder.scalings.items()}
    features_df = literal_table(
        test_df.sparkSession,
        (
            {"place": index, "encoded_name": name, **scalings.get(name, {})}
            for index, name in enumerate(encoder.names)
        ),
        "place int, encoded_name string, fill_value double, center double, scale double",
    )
    encoded_df = encoder.pipeline.transform(test_df)
    means = encoded_df.agg(vector_to_array(Summarizer.mean(F.col(FEATURES)))).scalar()
    return features_df.withColumn("test_mean", F.get(means, "place")).drop("place")


def _distinct_category_rows(df: DataFrame, task: Task) -> DataFrame:
    """Return the fewest rows that cover every category in ``df``, with null numeric columns."""
    categories_df = df.agg(
        *[F.collect_set(name).alias(name) for name in task.categorical]
    )
    null_numeric_cols = [
        F.lit(None).cast("double").alias(name) for name in task.numeric
    ]
    return categories_df.select(
        F.inline(F.arrays_zip(*task.categorical)), *null_numeric_cols
    )


def _fit_scalings(df: DataFrame, task: Task) -> dict[str, Scaling]:
    medians = exact_percentiles(df, task.numeric, [50])
    fill_values = {name: as_float(medians[name][50]) or 0.0 for name in task.numeric}
    moments = [
        (name, {"center": F.avg(name), "deviation": F.stddev_pop(name)})
        for name in task.numeric
    ]
    scans = [
        df.fillna(fill_values).select(
            explode_entries("name", dict(moments[start : start + INPUTS_PER_SCAN]))
        )
        for start in range(0, len(moments), INPUTS_PER_SCAN)
    ]
    return {
        row.name: Scaling(
            fill_values[row.name], row.center or 0.0, row.deviation or 1.0
        )
        for rows in run_concurrently(df.sparkSession, (scan.collect for scan in scans))
        for row in rows
    }
