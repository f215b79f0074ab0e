"""Serialize the three reports as nested JSON. Each is built from a few summary rows."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Row, SparkSession

from halfstar.sources.files import Files

# Downstream consumers depend on these section keys and field names.
GLOBAL_SECTION = "Q3.1.1"
SIDE_SECTIONS = {"users": ("Q3.1.2", "Users"), "items": ("Q3.1.3", "Items")}
ERROR_SECTION = "Q3.1.4"
DURATION_SECTION = "Q3.1.5"
LIST_SECTIONS = {"baseline": "Q4.1.1", "popularity": "Q4.1.2"}
METHODS = {
    "global": "Global",
    "user": "PerUser",
    "item": "PerItem",
    "baseline": "Baseline",
}

Document = dict[str, Any]


def build_statistics_document(stats: Sequence[Row]) -> Document:
    """Build the statistics report from the two rows returned by `statistics.mean_spread`."""
    stats_by_side = {row.side: row for row in stats}
    document = {
        GLOBAL_SECTION: {"GlobalAverageRating": stats_by_side["users"].global_mean}
    }
    for side, (section, name) in SIDE_SECTIONS.items():
        row = stats_by_side[side]
        document[section] = {
            f"{name}AverageRating": {
                "min": row.min_mean,
                "max": row.max_mean,
                "average": row.mean_of_means,
            },
            f"All{name}CloseToGlobalAverageRating": row.all_close,
            f"Ratio{name}CloseToGlobalAverageRating": row.close_ratio,
        }
    return document


def build_errors_document(errors: Sequence[Row]) -> Document:
    """Build the prediction report's MAE section from `evaluation.compare_predictors` rows."""
    mae = {row.predictor: row.mae for row in errors}
    return {
        ERROR_SECTION: {
            f"Mae{name}Method": mae[method] for method, name in METHODS.items()
        }
    }


def build_durations_document(durations: Sequence[Row]) -> Document:
    """Build the prediction report's timing section, with nulls for predictors that have no runs."""
    timings = {row.predictor: row.asDict() for row in durations}
    field_to_column = {
        "min": "min_us",
        "max": "max_us",
        "average": "mean_us",
        "stddev": "stddev_us",
    }
    section = {
        f"DurationInMicrosecFor{name}Method": {
            field: timings.get(method, {}).get(column)
            for field, column in field_to_column.items()
        }
        for method, name in METHODS.items()
    }
    ratio = timings.get("baseline", {}).get("ratio_to_global")
    return {
        DURATION_SECTION: section | {"RatioBetweenBaselineMethodAndGlobalMethod": ratio}
    }


def build_recommendations_document(recommendations: Sequence[Row]) -> Document:
    """Build the recommendation report: a ranked list of `[id, title, score]` per predictor."""
    document = {section: [] for section in LIST_SECTIONS.values()}
    for row in sorted(recommendations, key=lambda row: row.rank):
        document[LIST_SECTIONS[row.predictor]].append(
            [row.item_id, row.title, row.prediction]
        )
    return document


def write_report(spark: SparkSession, document: Document, path: str) -> None:
    """Write `document` as one indented JSON file, which takes the place of an earlier report."""
    text = json.dumps(document, indent=2, ensure_ascii=False)
    Files(spark).write_text(path, text + "\n", replace=True)
