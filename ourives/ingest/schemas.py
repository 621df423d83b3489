"""Track the columns discovered in each feed's files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import Feed
from ourives.operators.frames import summarize
from ourives.sources.landing import is_header_sql
from ourives.storage.commits import Commits

logger = logging.getLogger(__name__)

_MAX_LOGGED_NAMES = 10


class SavedSchema:
    """A feed's discovered columns, stored as a table since a malformed file can add any number."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed) -> None:
        self._feed = feed
        self._additions = Commits(spark, folder)

    def read(self) -> DataFrame:
        """Return each column's `name`, first `version`, position (`place`) and `noise` flag.

        `place` is the column's lowest position in that version. `noise` marks names seen only in
        first lines that contain no declared column and therefore are not headers.
        """
        history = self._additions.read(
            "name string, noise boolean, version int, place int"
        )
        first_seen = summarize(
            history, ["name"], "min(struct(noise, version, place)) AS first"
        )
        return first_seen.select("name", "first.version", "first.place", "first.noise")

    def extend(self, headers: DataFrame) -> None:
        """Save new names from the `header` column, logging schema drift after the first version."""
        version = self._additions.next_number()
        names = headers.selectExpr(
            f"NOT {is_header_sql(self._feed)} AS noise",
            "posexplode(header) AS (place, name)",
        )
        seen = summarize(
            names.where("name != ''"), ["name"], "min(struct(noise, place)) AS first"
        )
        added = seen.selectExpr("name", "first.*", f"{version} AS version")
        if version:
            noise_sql = "explode(array_distinct(array(noise, true))) AS noise"
            added = added.join(
                self.read().selectExpr("name", noise_sql), ["name", "noise"], "anti"
            )
            examples = added.orderBy("noise", "place", "name").head(_MAX_LOGGED_NAMES)
            if not examples:
                return
            if new_columns := [row.name for row in examples if not row.noise]:
                logger.warning(
                    "Files of feed %s have new columns: %s",
                    self._feed.name,
                    new_columns,
                )
        self._additions.write(version, added)
