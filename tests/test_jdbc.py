"""The JDBC range reader passes bounds through, or finds them with one MIN/MAX query.

No database is available to the tests, so a stand-in records the calls that
Spark's JDBC reader would receive.
"""

from ledgerlift.sources.jdbc import read_jdbc_partitioned


class _Result:
    def __init__(self, row):
        self._row = row

    def first(self):
        return self._row


class _Reader:
    def __init__(self, bounds):
        self.calls = []
        self.bounds = bounds

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        self.calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound, n=numPartitions))
        if column is None:
            return _Result(tuple(self.bounds))
        return "frame"


class _Session:
    def __init__(self, bounds=(None, None)):
        self.read = _Reader(bounds)


def test_given_bounds_are_passed_through():
    spark = _Session()
    assert read_jdbc_partitioned(spark, "jdbc:x", "registry", "hash_key", {}, lower=1, upper=1_000_000) == "frame"
    assert spark.read.calls == [dict(url="jdbc:x", table="registry", column="hash_key", lower=1, upper=1_000_000, n=8)]


def test_missing_bounds_come_from_one_min_max_query():
    spark = _Session(bounds=(-5, 2_000_000))
    read_jdbc_partitioned(spark, "jdbc:x", "registry", "hash_key", {"user": "u"}, num_partitions=8)
    first, second = spark.read.calls
    assert first["column"] is None and "MIN(hash_key)" in first["table"] and "MAX(hash_key)" in first["table"]
    assert (second["lower"], second["upper"], second["n"]) == (-5, 2_000_000, 8)


def test_empty_or_single_value_column_still_reads_everything():
    spark = _Session(bounds=(None, None))
    read_jdbc_partitioned(spark, "jdbc:x", "registry", "hash_key", {})
    assert (spark.read.calls[-1]["lower"], spark.read.calls[-1]["upper"]) == (0, 1)
