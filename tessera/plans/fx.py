"""Currency-conversion bot over a message table and landed exchange-rate responses.

Messages are parsed into (base, quote, amount) or the first reason they
are malformed.  Each well-formed request is converted at the rate in force
when it was sent: the latest good rate payload for its base fetched at or
before ``sent_at``.

The as-of lookup never pairs requests with every earlier payload.  Rate
payloads are few (a handful per base and day, independent of message
volume), so they are folded into a per (base, day) index holding the day's
fetches in order plus the last fetch before that day.  Each request then
makes one equi-join on (base, day) and picks its payload from that short
array; one chat sending a tenth of all messages changes nothing, because
the join key is the calendar day, not the chat.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import WHITESPACE_CLASS, float_text, map_values, round_money, split_words
from tessera.session import work_dir
from tessera.sources.payloads import flatten_rates, parse_rate_payloads
from tessera.sources.tables import read_table

# Currency words the bot understands (matched ignoring case) and their codes.
CURRENCY_WORDS = {"доллар": "USD", "евро": "EUR", "рубль": "RUB"}
# A finite decimal amount: sign, digits with optional fraction or a bare
# fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ERROR_PREFIX = "Ошибка: "
# Reply texts per status; {base_word} and {quote_word} are filled in.
ERROR_TEXTS = {
    "token_count": "Неверный формат запроса. Используйте: <валюта1> <валюта2> <количество>",
    "not_a_number": "Количество должно быть числом",
    "not_positive": "Количество должно быть положительным числом",
    "unknown_base": "Неизвестная валюта: {base_word}",
    "unknown_quote": "Неизвестная валюта: {quote_word}",
    "no_rate": "Ошибка при получении данных от API",
    "pair_missing": "Невозможно сконвертировать {base_word} в {quote_word}",
}


def load_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "fx_messages")


def load_rate_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "fx_rate_payloads")


# ------------------------------------------------------------------- rates

def rates_table(payloads: DataFrame) -> DataFrame:
    """One row per good payload and quote: payload_id, base, fetched_at, quote, rate."""
    return flatten_rates(parse_rate_payloads(payloads))


def fx_rates_flatten(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Flatten landed rate responses; failed ones are written aside with their reason."""
    parsed = parse_rate_payloads(load_rate_payloads(spark, source_dir))
    parsed.where(F.col("reason").isNotNull()).select("payload_id", "base", "fetched_at", "status", "reason") \
        .write.mode("overwrite").parquet(quarantine or work_dir(spark, "fx_rate_quarantine"))
    return flatten_rates(parsed)


def daily_fetches(rates: DataFrame) -> DataFrame:
    """Per base and calendar day, that day's fetches (fetched_at, payload_id) in time order."""
    # One row per quote comes in; the set keeps each fetch once, in the same single shuffle.
    return rates.groupBy("base", F.to_date("fetched_at").alias("day")).agg(
        F.array_sort(F.collect_set(F.struct("fetched_at", "payload_id"))).alias("fetches"))


def rate_changes(rates: DataFrame) -> DataFrame:
    """Per base, quote and day the day's last fetched rate against the previous day that has one.

    The last rate of a day (latest fetched_at, then highest payload_id) is a
    map-side combined aggregate; the day-over-day step is a window per
    currency pair, which holds one row per calendar day whatever the
    number of fetches.  A jump in ``pct_change`` points at a bad payload.
    """
    daily = rates.where((F.col("quote") != F.col("base")) & F.col("rate").isNotNull()).groupBy(
        "base", "quote", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("fetches"),
        F.max_by("rate", F.struct("fetched_at", "payload_id")).alias("rate"))
    pair = Window.partitionBy("base", "quote").orderBy("day")
    stepped = daily.select("*", F.lag("day").over(pair).alias("prev_day"),
                           F.lag("rate").over(pair).alias("prev_rate"))
    change = F.col("rate") - F.col("prev_rate")
    return stepped.select("base", "quote", "day", "fetches", "rate", "prev_day", "prev_rate",
                          change.alias("change"),
                          F.try_divide(F.lit(100.0) * change, F.col("prev_rate")).alias("pct_change"))


def fx_rate_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-over-day change of each currency pair's last fetched rate, from the good rate payloads."""
    return rate_changes(rates_table(load_rate_payloads(spark, source_dir)))


def rate_index(rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The as-of index of the rate fetches, built from the fetches alone.

    Returns (index, span).  ``index`` has one row per base and calendar day
    from the base's first to its last fetch day, with that day's fetches in
    time order and ``carry``, the last fetch before the day.  ``span`` has
    one row per base with its last fetch day and ``final``, its last fetch
    overall, for requests sent after it.
    """
    daily = daily_fetches(rates).withColumn("__last", F.try_element_at(F.col("fetches"), F.lit(-1)))
    span = daily.groupBy("base").agg(F.min("day").alias("__first"), F.max("day").alias("__last_day"),
                                     F.max_by("__last", "day").alias("final"))
    days = span.select("base", F.explode(F.sequence("__first", "__last_day")).alias("day"))
    cal = days.join(daily, ["base", "day"], "left")
    w = Window.partitionBy("base").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    index = cal.select("base", "day", "fetches", F.last("__last", True).over(w).alias("carry"))
    return index, span.select("base", "__last_day", "final")


def as_of_payload(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach ``rate_payload_id``: the latest payload of the request's base fetched at or before sent_at.

    Ties on fetched_at go to the larger payload_id.  Each request makes two
    equi-joins with tables bounded by the calendar and the fetch count (never
    by the messages) and picks its payload from a short array.
    """
    index, span = rate_index(rates)
    req = requests.withColumn("day", F.to_date("sent_at"))
    # ``span`` has one row per base currency, a set bounded by the currency
    # codes, so it is always broadcast: a shuffle on three keys would put a
    # third of the requests in one task.  ``index`` (bases x calendar days)
    # is left to the size-checked join choice.
    joined = req.join(index, ["base", "day"], "left").join(F.broadcast(span), "base", "left")
    same_day = F.filter("fetches", lambda h: h["fetched_at"] <= F.col("sent_at"))
    chosen = (F.when(F.col("day") > F.col("__last_day"), F.col("final"))
              .otherwise(F.coalesce(F.try_element_at(same_day, F.lit(-1)), F.col("carry"))))
    return (joined.withColumn("rate_payload_id", chosen.getField("payload_id"))
            .drop("day", "fetches", "carry", "__last_day", "final"))


# ----------------------------------------------------------------- parsing

def parse_requests(messages: DataFrame) -> DataFrame:
    """Tokens, currency codes, amount and status for each distinct message."""
    msgs = messages.dropDuplicates(["message_id"])
    tok = msgs.withColumn("__t", split_words("text"))
    n = F.size("__t")
    third = F.try_element_at(F.col("__t"), F.lit(3))
    amount_raw = F.when(third.rlike(NUMBER_PATTERN), third.try_cast("double"))
    finite = amount_raw.isNotNull() & (F.abs(amount_raw) != F.lit(float("inf")))
    base_word = F.try_element_at(F.col("__t"), F.lit(1))
    quote_word = F.try_element_at(F.col("__t"), F.lit(2))
    tok = tok.withColumns({
        "base_word": base_word, "quote_word": quote_word,
        "base": map_values(F.lower(base_word), CURRENCY_WORDS),
        "quote": map_values(F.lower(quote_word), CURRENCY_WORDS),
        "amount": F.when((n == 3) & finite, amount_raw),
    })
    status = (F.when(n != 3, F.lit("token_count"))
              .when(F.col("amount").isNull(), F.lit("not_a_number"))
              .when(F.col("amount") <= 0, F.lit("not_positive"))
              .when(F.col("base").isNull(), F.lit("unknown_base"))
              .when(F.col("quote").isNull(), F.lit("unknown_quote"))
              .otherwise(F.lit("ok")))
    return tok.withColumn("status", status).select(
        "message_id", "chat_id", "sent_at", "base_word", "quote_word", "base", "quote", "amount", "status")


def fx_parse_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each message into base, quote and amount, or give the first reason it is malformed."""
    return parse_requests(load_messages(spark, source_dir))


def convert_all(parsed: DataFrame, rates: DataFrame) -> DataFrame:
    """Every parsed message with its final status; well-formed ones converted at the rate in force.

    Status is the parse status, else 'no_rate' (no payload of the base at
    or before sent_at), 'pair_missing' (the payload lacks the quote) or
    'ok'.  One pass: errors and conversions flow through the same plan.
    ``result`` is NULL from 1e16 on, where its type ends; ``rounded`` holds every amount.
    """
    located = as_of_payload(parsed, rates)
    quotes = rates.select(F.col("payload_id").alias("rate_payload_id"), "quote", F.col("rate").alias("__rate"))
    joined = located.join(quotes, ["rate_payload_id", "quote"], "left")
    rate = F.when(F.col("base") == F.col("quote"), F.coalesce(F.col("__rate"), F.lit(1.0))).otherwise(
        F.col("__rate"))
    parsed_ok = F.col("status") == "ok"
    status = (F.when(~parsed_ok, F.col("status"))
              .when(F.col("rate_payload_id").isNull(), F.lit("no_rate"))
              .when(rate.isNull(), F.lit("pair_missing")).otherwise(F.lit("ok")))
    joined = joined.withColumns({"__final": status, "__r": rate})
    done, product = F.col("__final") == "ok", F.col("__r") * F.col("amount")
    return joined.select(
        "message_id", "chat_id", "sent_at", "base_word", "quote_word", "base", "quote", "amount",
        F.col("status").alias("parse_status"),
        F.when(parsed_ok, F.col("rate_payload_id")).alias("rate_payload_id"),
        F.when(done, F.col("__r")).alias("rate"),
        F.when(done, round_money(product).try_cast("decimal(18,2)")).alias("result"),
        F.when(done, F.coalesce(round_money(product).cast("double"), product)).alias("rounded"),
        F.col("__final").alias("status"))


def convert(parsed: DataFrame, rates: DataFrame) -> DataFrame:
    """Conversions of the well-formed requests only."""
    return convert_all(parsed, rates).where(F.col("parse_status") == "ok").drop("parse_status", "rounded")


def fx_convert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Converted amounts of the well-formed requests."""
    parsed = parse_requests(load_messages(spark, source_dir))
    rates = rates_table(load_rate_payloads(spark, source_dir))
    return convert(parsed, rates).select("message_id", "base", "quote", "amount", "rate_payload_id", "rate",
                                         "result", "status")


def _filled(template: str) -> Column:
    """A reply template as a Column, with {base_word} and {quote_word} replaced by the tokens."""
    parts = []
    for piece in re.split(r"(\{base_word\}|\{quote_word\})", template):
        if piece in ("{base_word}", "{quote_word}"):
            parts.append(F.coalesce(F.col(piece[1:-1]), F.lit("")))
        elif piece:
            parts.append(F.lit(piece))
    return F.concat(F.lit(ERROR_PREFIX), *parts)


def reply_texts(converted: DataFrame) -> DataFrame:
    """Reply text for every message of ``convert_all``: the conversion or the error for its status."""
    rows = converted.withColumns({"__amount": float_text("amount"), "__rounded": float_text("rounded")})
    reply = F.when(F.col("status") == "ok", F.concat_ws(
        " ", "__amount", "base_word", F.lit("="), "__rounded", "quote_word"))
    for status, template in ERROR_TEXTS.items():
        reply = reply.when(F.col("status") == status, _filled(template))
    return rows.select("message_id", "chat_id", "sent_at", reply.alias("reply"))


def fx_replies(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The bot's reply to every message, written to a table keyed by message_id."""
    parsed = parse_requests(load_messages(spark, source_dir))
    rates = rates_table(load_rate_payloads(spark, source_dir))
    replies = reply_texts(convert_all(parsed, rates)).drop("sent_at")
    target = target or work_dir(spark, "fx_replies")
    replies.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------ reference SQL

_TOKENS_SQL = f"regexp_extract_all(text, '[^{WHITESPACE_CLASS.replace(chr(92) * 2, chr(92))}]+')"
_PARSE_SQL = f"""
m AS (SELECT DISTINCT * FROM fx_messages),
t AS (SELECT message_id, chat_id, sent_at, {_TOKENS_SQL} AS tk FROM m),
a AS (SELECT *, len(tk) AS n,
             CASE WHEN len(tk) >= 1 THEN tk[1] END AS base_word,
             CASE WHEN len(tk) >= 2 THEN tk[2] END AS quote_word,
             CASE WHEN len(tk) = 3 AND regexp_full_match(tk[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(tk[3] AS DOUBLE) END AS amt FROM t),
b AS (SELECT *, CASE WHEN amt IS NOT NULL AND NOT isinf(amt) THEN amt END AS amount,
             CASE lower(base_word) WHEN 'доллар' THEN 'USD' WHEN 'евро' THEN 'EUR' WHEN 'рубль' THEN 'RUB' END AS base,
             CASE lower(quote_word) WHEN 'доллар' THEN 'USD' WHEN 'евро' THEN 'EUR' WHEN 'рубль' THEN 'RUB' END AS quote
      FROM a),
pr AS (SELECT message_id, chat_id, sent_at, base_word, quote_word, base, quote, amount,
              CASE WHEN n <> 3 THEN 'token_count' WHEN amount IS NULL THEN 'not_a_number'
                   WHEN amount <= 0 THEN 'not_positive' WHEN base IS NULL THEN 'unknown_base'
                   WHEN quote IS NULL THEN 'unknown_quote' ELSE 'ok' END AS status FROM b)"""
_RATES_SQL = """
rp AS (SELECT payload_id, base, fetched_at,
              CASE WHEN status = 200 AND json_valid(body) THEN
                CAST(json_extract(body, '$.rates') AS MAP(VARCHAR, DOUBLE)) END AS rates FROM fx_rate_payloads),
rt AS (SELECT payload_id, base, fetched_at, unnest(map_keys(rates)) AS quote, unnest(map_values(rates)) AS rate
       FROM rp WHERE rates IS NOT NULL)"""
_CONVERT_SQL = _PARSE_SQL + "," + _RATES_SQL + """,
hd AS (SELECT DISTINCT base, fetched_at, payload_id FROM rt),
lk AS (SELECT pr.*, (SELECT h.payload_id FROM hd h WHERE h.base = pr.base AND h.fetched_at <= pr.sent_at
                     ORDER BY h.fetched_at DESC, h.payload_id DESC LIMIT 1) AS rate_payload_id
       FROM pr WHERE status = 'ok'),
cv AS (SELECT lk.*, CASE WHEN lk.base = lk.quote THEN coalesce(rt.rate, 1.0) ELSE rt.rate END AS r
       FROM lk LEFT JOIN rt ON rt.payload_id = lk.rate_payload_id AND rt.quote = lk.quote),
co AS (SELECT message_id, chat_id, base_word, quote_word, base, quote, amount, rate_payload_id,
              CASE WHEN rate_payload_id IS NULL THEN 'no_rate' WHEN r IS NULL THEN 'pair_missing' ELSE 'ok' END AS st,
              r FROM cv)"""

FX_RATES_FLATTEN_SQL = "WITH " + _RATES_SQL + "\nSELECT payload_id, base, fetched_at, quote, rate FROM rt"
FX_PARSE_REQUESTS_SQL = "WITH " + _PARSE_SQL + "\nSELECT * FROM pr"
FX_CONVERT_SQL = "WITH " + _CONVERT_SQL + """
SELECT message_id, base, quote, amount, rate_payload_id, CASE WHEN st = 'ok' THEN r END AS rate,
       CASE WHEN st = 'ok' THEN TRY_CAST(printf('%.2f', r * amount) AS DECIMAL(18,2)) END AS result, st AS status
FROM co"""
FX_REPLIES_SQL = "WITH " + _CONVERT_SQL + """,
al AS (SELECT pr.message_id, pr.chat_id, pr.base_word, pr.quote_word, pr.amount, coalesce(co.st, pr.status) AS st,
              CASE WHEN co.st = 'ok' THEN TRY_CAST(printf('%.2f', co.r * co.amount) AS DECIMAL(18,2)) END AS result
       FROM pr LEFT JOIN co USING (message_id))
SELECT message_id, chat_id, CASE st
  WHEN 'ok' THEN CAST(amount AS VARCHAR) || ' ' || base_word || ' = ' || CAST(CAST(result AS DOUBLE) AS VARCHAR)
                 || ' ' || quote_word
  WHEN 'token_count' THEN 'Ошибка: Неверный формат запроса. Используйте: <валюта1> <валюта2> <количество>'
  WHEN 'not_a_number' THEN 'Ошибка: Количество должно быть числом'
  WHEN 'not_positive' THEN 'Ошибка: Количество должно быть положительным числом'
  WHEN 'unknown_base' THEN 'Ошибка: Неизвестная валюта: ' || coalesce(base_word, '')
  WHEN 'unknown_quote' THEN 'Ошибка: Неизвестная валюта: ' || coalesce(quote_word, '')
  WHEN 'no_rate' THEN 'Ошибка: Ошибка при получении данных от API'
  WHEN 'pair_missing' THEN 'Ошибка: Невозможно сконвертировать ' || base_word || ' в ' || quote_word
  END AS reply
FROM al"""
FX_RATE_CHANGES_SQL = "WITH " + _RATES_SQL + """,
dl AS (SELECT base, quote, CAST(fetched_at AS DATE) AS day, rate,
              count(*) OVER (PARTITION BY base, quote, CAST(fetched_at AS DATE)) AS fetches,
              row_number() OVER (PARTITION BY base, quote, CAST(fetched_at AS DATE)
                                 ORDER BY fetched_at DESC, payload_id DESC) AS k
       FROM rt WHERE quote <> base AND rate IS NOT NULL),
ls AS (SELECT base, quote, day, CAST(fetches AS INTEGER) AS fetches, rate FROM dl WHERE k = 1)
SELECT base, quote, day, fetches, rate,
       lag(day) OVER (PARTITION BY base, quote ORDER BY day) AS prev_day,
       lag(rate) OVER (PARTITION BY base, quote ORDER BY day) AS prev_rate,
       rate - lag(rate) OVER (PARTITION BY base, quote ORDER BY day) AS change,
       100.0 * (rate - lag(rate) OVER (PARTITION BY base, quote ORDER BY day))
         / nullif(lag(rate) OVER (PARTITION BY base, quote ORDER BY day), 0) AS pct_change
FROM ls"""
