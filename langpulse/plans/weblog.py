"""Summaries of a support-site web log: requests per user, visit frequency, IPs of account holders.

Log lines are ``IP - USER [time] "request" status bytes``. Fields are taken by
position after splitting on single spaces, so a doubled space shifts them, as
in any positional reader; lines with fewer than three fields are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.functions.columns import first_csv_field, log_request_time, space_fields


def log_fields(log: DataFrame) -> DataFrame:
    """``(ip, user_id)`` of every log line with at least three fields."""
    fields = log.select(space_fields("line").alias("f"))
    return fields.where(F.size("f") >= 3).select(F.col("f")[0].alias("ip"), F.col("f")[2].alias("user_id"))


def requests_per_user(log: DataFrame) -> DataFrame:
    """Lines per user field, with or without an account; repeated lines counted."""
    return log_fields(log).groupBy("user_id").agg(F.count(F.lit(1)).alias("num_requests"))


def visit_frequency(per_user: DataFrame) -> DataFrame:
    """Number of users at each request count."""
    return per_user.groupBy("num_requests").agg(F.count(F.lit(1)).alias("num_users"))


def account_ids(accounts: DataFrame) -> DataFrame:
    """Distinct account numbers: the text before the first comma, untrimmed."""
    return accounts.select(first_csv_field("line").alias("user_id")).distinct()


def account_ips(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every IP of each account holder's lines, sorted, one entry per line.

    Lines are first counted per ``(user, ip)`` (with map-side combining), so a
    very busy user reaches the account join and the list-building shuffle as
    one row per distinct address rather than one per request; each list is
    expanded back to one entry per line only in its final row. The account set
    is joined, never collected to the driver.
    """
    pairs = log_fields(log).groupBy("user_id", "ip").agg(F.count(F.lit(1)).alias("n"))
    known = pairs.join(account_ids(accounts), "user_id", "left_semi")
    per_user = known.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("ip", "n"))).alias("p"))
    ips = F.flatten(F.transform("p", lambda x: F.array_repeat(x["ip"], x["n"].cast("int"))))
    return per_user.select("user_id", ips.alias("ips"))


def account_ip_lines(per_user: DataFrame) -> DataFrame:
    """One ``(user,List(ip, ip, ...))`` text line per account holder."""
    return per_user.select(
        F.format_string("(%s,List(%s))", F.col("user_id"), F.array_join("ips", ", ")).alias("value"))


def timed_requests(log: DataFrame) -> DataFrame:
    """``(ts, user_id)`` of lines with a user field and a readable request time."""
    fields = log.select(space_fields("line").alias("f"), log_request_time("line").alias("ts"))
    return fields.where((F.size("f") >= 3) & F.col("ts").isNotNull()).select(
        "ts", F.col("f")[2].alias("user_id"))


def requests_per_hour(log: DataFrame) -> DataFrame:
    """Lines per hour of request time and user field."""
    return timed_requests(log).groupBy(
        F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"), "user_id"
    ).agg(F.count(F.lit(1)).alias("num_requests"))


# Equivalent SQL (DuckDB) over the raw tables, for tests -------------------------------------

REQUESTS_PER_USER_SQL = """
SELECT string_split(line, ' ')[3] AS user_id, count(*) AS num_requests
FROM weblog WHERE len(string_split(line, ' ')) >= 3 GROUP BY 1"""

VISIT_FREQUENCY_SQL = """
SELECT num_requests, count(*) AS num_users FROM (""" + REQUESTS_PER_USER_SQL + """) GROUP BY 1"""

ACCOUNT_IPS_SQL = """
SELECT user_id, list_sort(list(ip)) AS ips
FROM (SELECT string_split(line, ' ')[1] AS ip, string_split(line, ' ')[3] AS user_id
      FROM weblog WHERE len(string_split(line, ' ')) >= 3)
WHERE user_id IN (SELECT split_part(line, ',', 1) FROM accounts)
GROUP BY user_id"""

REQUESTS_PER_HOUR_SQL = r"""
SELECT CAST(date_trunc('hour', ts) AS TIMESTAMP) AS hour_start, user_id, count(*) AS num_requests
FROM (SELECT try_strptime(regexp_extract(line, '\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) \+0000\]', 1),
                          '%d/%b/%Y:%H:%M:%S') AS ts,
             string_split(line, ' ')[3] AS user_id
      FROM weblog WHERE len(string_split(line, ' ')) >= 3)
WHERE ts IS NOT NULL GROUP BY 1, 2"""
