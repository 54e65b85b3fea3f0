"""meterqa: completeness checks of smart-meter interval data on Spark.

Given a meter registry, the readings collected by the head-end system (HES)
and the readings stored by meter data management (MDM), it counts each active
meter's distinct readings per day, lists the meters that reported but whose
stored day is incomplete, and stores the results so any day or range can be
rerun safely.
"""

from meterqa.rules import ValidationRules

__all__ = ["ValidationRules"]
