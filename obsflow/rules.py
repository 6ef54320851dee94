"""Alert rules: the critical-reading thresholds, as literals or as data.

A rule says: readings with this LOINC code whose value compares to the
threshold (inclusively) are anomalies of this type. The two default rules are
tachycardia (heart rate >= 110) and hypoxemia (SpO2 <= 89). There is no
plausibility check, so an SpO2 of 0 or -1 alerts, and a null code or value
never does.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.schemas import HEART_RATE_CODE, SPO2_CODE


@dataclass(frozen=True)
class Rule:
    loinc_code: str
    comparison: str  # ">=" or "<=", inclusive
    threshold: int
    anomaly_type: str
    metric_name: str

    def matches(self, code: Column, value: Column) -> Column:
        if self.comparison == ">=":
            test = value >= F.lit(self.threshold)
        elif self.comparison == "<=":
            test = value <= F.lit(self.threshold)
        else:
            raise ValueError(f"unsupported comparison {self.comparison!r}")
        return (code == F.lit(self.loinc_code)) & test


TACHYCARDIA = Rule(HEART_RATE_CODE, ">=", 110, "Tachycardia", "Heart rate")
HYPOXEMIA = Rule(SPO2_CODE, "<=", 89, "Hypoxemia", "SpO2")
DEFAULT_RULES = (TACHYCARDIA, HYPOXEMIA)


def is_tachycardia(code: Column, value: Column) -> Column:
    return TACHYCARDIA.matches(code, value)


def is_hypoxemia(code: Column, value: Column) -> Column:
    return HYPOXEMIA.matches(code, value)


def is_critical(code: Column, value: Column, rules=DEFAULT_RULES) -> Column:
    """OR of the rules. Null code or value yields null or false, and a filter
    drops the row either way."""
    return reduce(lambda a, b: a | b, (r.matches(code, value) for r in rules))


def detect_anomalies(readings: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Keep the readings that trip any rule; one stateless filter."""
    return readings.filter(is_critical(F.col("loinc_code"), F.col("metric_value"), rules))
