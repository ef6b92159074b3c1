"""Heavy hitters and address entropy in bounded memory, even when a flood spoofs many distinct addresses."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    min_by,
    rand,
)

from tracemill.functions.names import trace_date, trace_month
from tracemill.operators.batches import iter_id_batches
from tracemill.operators.properties import ENDPOINTS, parse_packet_properties
from tracemill.sources.scratch import materialize
from tracemill.sources.tables import read_packets

# Maximum number of sampled addresses per broadcast (tens of megabytes).
MAX_PROBES = 1_000_000


def find_heavy_hitters(packets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every address with at least `min_share` of the packets, per month and ``side``.

    No address below half of `min_share` is returned. A frequent-items sketch with m counters has an error of at
    most 3.5 / m of the total. With 32 / `min_share` counters that is well under a quarter of `min_share`, so a
    threshold at three quarters is guaranteed to separate the two classes.
    """
    sketch = expr(
        f"approx_top_k(address, {math.ceil(2 / min_share)}, {math.ceil(32 / min_share)})"
    )
    monthly = (
        _unpivot_endpoints(packets)
        .groupBy(trace_month(), "side")
        .agg(sketch.alias("top"), count("*").alias("total"))
    )
    candidates = monthly.select(
        "trace_month", "side", inline("top").alias("address", "estimate"), "total"
    )
    return candidates.filter(col("estimate") >= 0.75 * min_share * col("total"))


def estimate_entropy(
    packets: DataFrame, num_probes: int = 4096, seed: int = 1
) -> DataFrame:
    """Return the exact count ``n`` of address occurrences and their estimated entropy, per day and ``side``.

    Entropy is the mean of log2(n / count of the packet's address) over packets. The first pass assigns packets
    to `num_probes` random buckets and samples one from each; the second counts only the sampled addresses. The
    estimate is unbiased. Its standard error, the standard deviation of that logarithm divided by
    sqrt(`num_probes`), is a few hundredths of a bit for real traffic.
    """
    endpoints = _unpivot_endpoints(packets).withColumn("trace_date", trace_date())
    group_keys = ["trace_date", "side"]
    bucketed = endpoints.withColumns(
        {"lane": floor(rand(seed) * num_probes), "ticket": rand(-seed - 2**20)}
    )
    samples = bucketed.groupBy(*group_keys, "lane").agg(
        min_by("address", "ticket").alias("address"), count("*").alias("n")
    )
    sampled_addresses = materialize(
        samples.groupBy(*group_keys, "address").agg(F.sum("n").alias("weight")),
        "probes",
    )

    def count_sampled_addresses(days: list[str]) -> DataFrame:
        date_filter = col("trace_date").isin(days)
        matched = endpoints.filter(date_filter).join(
            broadcast(sampled_addresses.filter(date_filter)), [*group_keys, "address"]
        )
        return matched.groupBy(*group_keys, "address", "weight").count()

    # Process days in batches to bound the broadcast size while reading each day's files only once.
    batches = iter_id_batches(
        sampled_addresses.select("trace_date").distinct(),
        max(1, MAX_PROBES // (len(ENDPOINTS) * num_probes)),
    )
    counts = reduce(
        DataFrame.union,
        map(count_sampled_addresses, batches),
        count_sampled_addresses([]),
    )
    n = F.sum("weight")
    entropy = log2(n) - F.sum(col("weight") * log2("count")) / n
    return counts.groupBy(*group_keys).agg(
        n.alias("n"), greatest(entropy, lit(0.0)).alias("entropy_bits")
    )


def _unpivot_endpoints(packets: DataFrame) -> DataFrame:
    """Unpivot packets into one row per parseable source or destination address."""
    endpoints = parse_packet_properties(packets, *ENDPOINTS).unpivot(
        "trace_id", list(ENDPOINTS), "side", "address"
    )
    return endpoints.filter(isnotnull("address"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source and destination addresses with at least 1% of a month's packets."""
    return find_heavy_hitters(read_packets(spark, data_dir))


def approx_address_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily source and destination address entropy without counting every address."""
    return estimate_entropy(read_packets(spark, data_dir))
