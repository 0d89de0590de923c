"""Arrival-order pricing of an order stream against a rate stream, however micro-batches are cut.

Orders and rates share one arrival sequence (o_seq, r_seq), and each feed hands
on its rows in that order. An order is priced at the rate of its currency with
the greatest r_seq below its o_seq: the temporal join on processing time. A row
once priced is never revised.

One feed can run ahead of the other. An order therefore waits until the rate
feed has reached its number. Rates are kept by r_seq, so an order that is
delivered again, in whatever micro-batch, finds the rate that it met at first.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.operators.reduce import last_write
from tempora.plans.pricing import rates_by_arrival
from tempora.sources.schemas import ORDER_FEED, RATE_FEED
from tempora.sources.tables import read_if_present
from tempora.streaming.retained import Retained

#: Greatest r_seq received, the o_seq up to which orders were priced, and when the last rates came.
PROGRESS = "rate_seq BIGINT, priced_to BIGINT, rates_at DOUBLE"


class ArrivalPricing:
    """Prices the orders of each micro-batch; what later ones need is kept in `folder`.

    With `idle_seconds`, orders stop waiting once no rate has come for so long. A rate
    with a number below theirs that comes later still does not change them.
    """

    def __init__(self, spark: SparkSession, folder: str, idle_seconds: float | None = None):
        self.spark, self.folder, self.idle_seconds = spark, folder, idle_seconds
        self.waiting = Retained(spark, f"{folder}/waiting", ORDER_FEED)
        self.rates = Retained(spark, f"{folder}/rates", RATE_FEED)

    def price(self, feeds: DataFrame, batch_id: int) -> DataFrame:
        """The orders that the rate feed has reached with this micro-batch, with r_seq, r_time and r_rate.

        `feeds` has the new rows of both feeds (feed, o, r). The three columns are NULL where no
        rate of the currency has arrived before the order.
        """
        orders, rates = feeds.where(F.col("feed") == "order").select("o.*"), feeds.where(F.col("feed") == "rate").select("r.*")
        rate_seq, priced_to, rates_at = self._progress(batch_id - 1) or (-1, -1, time.time())
        newest, first = feeds.agg(F.max("r.r_seq"), F.min("o.o_seq")).first()
        if newest is not None:
            rate_seq, rates_at = max(rate_seq, newest), time.time()
        idle = self.idle_seconds is not None and time.time() - rates_at >= self.idle_seconds
        due = F.lit(True) if idle else F.col("o_seq") <= max(rate_seq + 1, priced_to)
        behind = F.col("o_seq") > priced_to
        ready = orders.where(due).unionByName(self.waiting.rows(batch_id - 1, behind & due))
        self.waiting.keep(orders.where(~due), batch_id, behind & ~due)
        self.rates.keep(rates, batch_id)
        known = self._carried(batch_id - 1).unionByName(rates).where(F.col("r_currency").isNotNull())
        last_write(known, "r_currency", "r_seq").write.mode("overwrite").parquet(f"{self.folder}/carried/batch={batch_id}")
        last = ready.agg(F.max("o_seq")).first()[0] if idle else None
        self._advance(batch_id, rate_seq, max(priced_to, rate_seq + 1, last or -1), rates_at)
        # Orders that have waited are numbered above `priced_to`.
        return rates_by_arrival(ready, self._rates_from(min(priced_to + 1, priced_to + 1 if first is None else first), batch_id))

    def preview(self) -> tuple[DataFrame, int]:
        """The orders still waiting, at the rates received so far, and the number of the next micro-batch.

        A replay that has stopped ends with them. The next micro-batch prices them again.
        """
        batch_id, _ = self._last_batch()
        return rates_by_arrival(self._left(), self._carried(batch_id)), batch_id + 1

    def settle(self) -> None:
        """Take the prices that `preview` gave as final, for results that can't be written again."""
        batch_id, progress = self._last_batch()
        last = self._left().agg(F.max("o_seq")).first()[0]
        if last is not None:
            self._advance(batch_id, progress.rate_seq, last, progress.rates_at)

    def _left(self) -> DataFrame:
        batch_id, progress = self._last_batch()
        return self.waiting.rows(batch_id, None if progress is None else F.col("o_seq") > progress.priced_to)

    def _last_batch(self):
        progress = read_if_present(self.spark, f"{self.folder}/progress", f"{PROGRESS}, batch BIGINT")
        last = None if progress is None else progress.orderBy(F.desc("batch")).first()
        return (-1, None) if last is None else (last.batch, last)

    def _advance(self, batch_id: int, rate_seq: int, priced_to: int, rates_at: float) -> None:
        progress = self.spark.createDataFrame([(rate_seq, priced_to, rates_at)], PROGRESS)
        progress.write.mode("overwrite").parquet(f"{self.folder}/progress/batch={batch_id}")

    def _progress(self, batch_id: int):
        found = read_if_present(self.spark, f"{self.folder}/progress/batch={batch_id}", PROGRESS)
        return None if found is None else found.first()

    def _carried(self, batch_id: int) -> DataFrame:
        """The last rate of each currency that had arrived by the end of a micro-batch."""
        found = read_if_present(self.spark, f"{self.folder}/carried/batch={batch_id}", RATE_FEED)
        return self.spark.createDataFrame([], RATE_FEED) if found is None else found

    def _rates_from(self, o_seq: int, batch_id: int) -> DataFrame:
        """All rates that an order numbered `o_seq` or more can meet.

        These are the last rate of each currency at the end of an earlier micro-batch that
        had not reached `o_seq` yet, and all rates since. That is mostly the micro-batch before; it lies
        further back only if an order is delivered again.
        """
        back = 1
        while batch_id >= back:
            rate_seq = self._progress(batch_id - back).rate_seq
            if rate_seq < o_seq:
                return self._carried(batch_id - back).unionByName(self.rates.rows(batch_id, F.col("r_seq") > rate_seq))
            back *= 2
        return self.rates.rows(batch_id)
