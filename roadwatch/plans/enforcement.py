"""Charges, section control and cloned tags: what follows from a vehicle's trips.

All jobs leave out vehicle id 0, which many untagged vehicles share.  Late reports count
at their event time and delivery order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadwatch import schema
from roadwatch.plans.traffic import DEFAULT_END, DEFAULT_LIMIT, DEFAULT_START
from roadwatch.plans.trips import SHARED_VID, TRIP_GAP_S, vehicle_trips
from roadwatch.sources.tables import read_position_reports

FEET_PER_MILE = 5280
CONGESTED_BELOW = 40
CONGESTION_WINDOW_S = 300
ENTRY_LANE = 0
CELL_S = 600


# ------------------------------------------------------------ cloned tags

def cloned_tag_suspects(reports: DataFrame) -> DataFrame:
    """Pairs of trips of one vehicle id on different roads at the same time.

    Trips are cut into ten-minute cells and only those that share one are compared; of the cells
    that two trips share, the first reports the pair.  A vehicle that drives all day is thus
    compared with its neighbours in time and not with all its trips.
    """
    cells = F.sequence(F.floor(F.col("start_time") / CELL_S), F.floor(F.col("end_time") / CELL_S))
    trips = (vehicle_trips(reports).select("vid", "xway", "dir", "start_time", "end_time")
             .withColumn("cell", F.explode(cells)))
    a, b = trips.alias("a"), trips.alias("b")
    start = F.greatest("a.start_time", "b.start_time")
    overlap = F.least("a.end_time", "b.end_time") - start
    return (a.join(b, (F.col("a.vid") == F.col("b.vid")) & (F.col("a.cell") == F.col("b.cell"))
                   & (F.struct("a.xway", "a.dir") < F.struct("b.xway", "b.dir"))
                   & (overlap >= 0) & (F.floor(start / CELL_S) == F.col("a.cell")))
            .select("a.vid", F.col("a.xway").alias("xway_a"), F.col("a.dir").alias("dir_a"),
                    F.col("a.start_time").alias("start_a"), F.col("b.xway").alias("xway_b"),
                    F.col("b.dir").alias("dir_b"), F.col("b.start_time").alias("start_b"),
                    overlap.alias("overlap_s")))


# ------------------------------------------------------- congestion charge

def segment_entries(reports: DataFrame) -> DataFrame:
    """Every entry of a vehicle into a segment, and whether it is ``charged``.

    A report enters its segment if the vehicle's previous one on this road was in another segment
    or over two minutes earlier.  It is charged if the segment's mean speed in the last
    full five minutes before was below 40 mph; without reports from then it is free.
    """
    previous = Window.partitionBy("vid", "xway", "dir").orderBy("time_s", "seq")
    moved = (F.lag("seg").over(previous).eqNullSafe(F.col("seg"))
             & (F.col("time_s") - F.lag("time_s").over(previous) <= TRIP_GAP_S))
    bucket = F.floor(F.col("time_s") / CONGESTION_WINDOW_S)
    entries = (reports.where(F.col("vid") != SHARED_VID)
               .select("vid", "xway", "dir", "seg", "time_s", (~moved).alias("entered"))
               .where("entered").withColumn("bucket", bucket - 1))
    congested = (reports.groupBy("xway", "dir", "seg", bucket.alias("bucket"))
                 .agg((F.avg("speed") < CONGESTED_BELOW).alias("congested"))
                 .where("congested"))
    return (entries.join(congested, ["xway", "dir", "seg", "bucket"], "left")
            .select("vid", "xway", "dir", "seg", "time_s",
                    F.coalesce("congested", F.lit(False)).alias("charged")))


def congestion_charge_bills(reports: DataFrame) -> DataFrame:
    """Entries and charged entries of each vehicle on each highway."""
    return (segment_entries(reports).groupBy("vid", "xway")
            .agg(F.count(F.lit(1)).alias("n_entries"), F.count_if("charged").alias("n_charged")))


def account_balances(reports: DataFrame) -> DataFrame:
    """For each report from an entry ramp, its vehicle's charges before that second.

    Requests and charges are put in one order by time, so a running count answers all of them
    at once.
    """
    charges = (segment_entries(reports).where("charged")
               .select("vid", "time_s", F.lit(None).cast("bigint").alias("seq")))
    requests = (reports.where((F.col("lane") == ENTRY_LANE) & (F.col("vid") != SHARED_VID))
                .select("vid", "time_s", "seq"))
    earlier = Window.partitionBy("vid").orderBy("time_s").rangeBetween(Window.unboundedPreceding, -1)
    charged_at = F.when(F.col("seq").isNull(), F.col("time_s"))
    return (charges.unionByName(requests)
            .withColumns({"n_charged": F.count(charged_at).over(earlier),
                          "last_charge_time": F.max(charged_at).over(earlier)})
            .where(F.col("seq").isNotNull())
            .select("seq", "vid", "time_s", "n_charged", "last_charge_time"))


# --------------------------------------------------------- section control

def section_speed_violations(reports: DataFrame, start_seg: int = DEFAULT_START,
                             end_seg: int = DEFAULT_END, limit: float = DEFAULT_LIMIT) -> DataFrame:
    """Eastbound trips that drove the stretch faster than ``limit`` on average.

    The stretch runs from a trip's first report in ``start_seg`` to its last in ``end_seg``;
    reports without a position keep a trip together but mark neither end.
    """
    placed = F.struct("time_s", "pos")

    def at(seg: int) -> Column:
        return F.when((F.col("seg") == seg) & F.col("pos").isNotNull(), placed)

    trip = F.session_window(F.timestamp_seconds("time_s"), f"{TRIP_GAP_S} seconds")
    miles = (F.col("exit.pos") - F.col("entry.pos")) / FEET_PER_MILE
    hours = (F.col("exit.time_s") - F.col("entry.time_s")) / 3600
    # Compared as products of whole numbers, so a mean of exactly the limit is none above it.
    too_fast = ((F.col("exit.pos") - F.col("entry.pos")).cast("bigint") * 3600
                > F.lit(limit) * FEET_PER_MILE * (F.col("exit.time_s") - F.col("entry.time_s")))
    return (reports.where((F.col("vid") != SHARED_VID) & (F.col("dir") == schema.EASTBOUND))
            .groupBy("vid", "xway", trip)
            .agg(F.min(at(start_seg)).alias("entry"), F.max(at(end_seg)).alias("exit"))
            .where((F.col("exit.time_s") > F.col("entry.time_s")) & too_fast)
            .select("vid", "xway", F.col("entry.time_s").alias("entry_time"),
                    F.col("exit.time_s").alias("exit_time"), (miles / hours).alias("avg_mph")))


# -------------------------------------------------------------------- jobs

def cloned_tag_suspects_job(spark: SparkSession, folder: str) -> DataFrame:
    return cloned_tag_suspects(read_position_reports(spark, folder))


def congestion_charge_bills_job(spark: SparkSession, folder: str) -> DataFrame:
    return congestion_charge_bills(read_position_reports(spark, folder))


def account_balances_job(spark: SparkSession, folder: str) -> DataFrame:
    return account_balances(read_position_reports(spark, folder))


def section_speed_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return section_speed_violations(read_position_reports(spark, folder))
