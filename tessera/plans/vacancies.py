"""Job-market analysis over a job-board snapshot.

Five tables: ``vacancies`` (the large fact table), ``employers``, ``areas``,
``industries`` and the ``employer_industries`` bridge.  Every query that
joins the fact table to a dimension first aggregates the fact table on the
join key, so the shuffle carries one row per key and map task instead of
one per vacancy, and a handful of employers posting everywhere cannot skew
a reducer.

Each query has a reference SQL text (DuckDB dialect, tables as views under
their own names) stating the same result; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import (
    any_present, contains_any, doubled_midpoint, exact_mean_rounded, floor_div, range_midpoint, tab_count)
from tessera.operators.hierarchy import roll_up
from tessera.operators.itemsets import frequent_sets
from tessera.operators.stats import exact_quantiles
from tessera.session import work_dir
from tessera.sources.tables import read_table

TABLES = ("vacancies", "employers", "areas", "industries", "employer_industries")

# Title fragments that mark a data-science vacancy (matched on the
# lower-cased title); 'ml' counts only when 'html' is absent.
DS_FRAGMENTS = ("data scientist", "data science", "исследователь данных", "machine learning")
DS_LIKE = "%машинн%обучен%"
JUNIOR_EXPERIENCE = "Нет опыта"
INTERNSHIP = "Стажировка"
SOFTWARE_INDUSTRY = "Разработка программного обеспечения"


@dataclass(frozen=True)
class JobMarket:
    vacancies: DataFrame
    employers: DataFrame
    areas: DataFrame
    industries: DataFrame
    employer_industries: DataFrame


def load(spark: SparkSession, source_dir: str) -> JobMarket:
    """Read the five tables with their declared schemas."""
    return JobMarket(*[read_table(spark, source_dir, name) for name in TABLES])


# ---------------------------------------------------------------- predicates

def is_data_science(name: str | Column = "name") -> Column:
    """Data-science title: a DS phrase, 'машинн...обучен', or 'ml' without 'html'."""
    low = F.lower(F.col(name) if isinstance(name, str) else name)
    ml = F.coalesce(low.contains("ml") & ~low.contains("html"), F.lit(False))
    return contains_any(low, DS_FRAGMENTS) | F.coalesce(low.like(DS_LIKE), F.lit(False)) | ml


def is_junior() -> Column:
    """Junior: 'junior' in the title, no experience, or an internship (exact values)."""
    return (F.coalesce(F.lower("name").contains("junior"), F.lit(False))
            | F.coalesce(F.col("experience") == JUNIOR_EXPERIENCE, F.lit(False))
            | F.coalesce(F.col("employment") == INTERNSHIP, F.lit(False)))


def is_non_junior() -> Column:
    """Non-junior: none of the junior marks after trimming; NULL experience or employment excludes."""
    return F.coalesce(
        ~F.lower("name").contains("junior")
        & (F.trim("experience") != JUNIOR_EXPERIENCE)
        & (F.trim("employment") != INTERNSHIP), F.lit(False))


def _ranked(df: DataFrame, order: Sequence[Column], k: int | None = None, name: str = "rank") -> DataFrame:
    """Top rows by ``order`` with a 1-based rank column; ``k`` limits the result."""
    if k is not None:
        df = df.orderBy(*order).limit(k)
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ------------------------------------------------------------------- counts

def vacancy_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in ``vacancies``."""
    return load(spark, source_dir).vacancies.agg(F.count(F.lit(1)).alias("n"))


def employer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in ``employers``."""
    return load(spark, source_dir).employers.agg(F.count(F.lit(1)).alias("n"))


def area_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in ``areas`` (countries, regions and towns)."""
    return load(spark, source_dir).areas.agg(F.count(F.lit(1)).alias("n"))


def industry_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in ``industries``."""
    return load(spark, source_dir).industries.agg(F.count(F.lit(1)).alias("n"))


def vacancies_with_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vacancies stating at least one salary bound."""
    vac = load(spark, source_dir).vacancies
    return vac.where(any_present("salary_from", "salary_to")).agg(F.count(F.lit(1)).alias("n"))


def average_salary_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact mean of each salary bound over its own non-NULL values, rounded half away from zero."""
    vac = load(spark, source_dir).vacancies
    agg = vac.agg(
        F.sum(F.col("salary_from").cast("decimal(38,0)")).alias("sf"), F.count("salary_from").alias("nf"),
        F.sum(F.col("salary_to").cast("decimal(38,0)")).alias("st"), F.count("salary_to").alias("nt"))
    return agg.select(
        exact_mean_rounded(F.col("sf"), F.col("nf")).cast("bigint").alias("avg_salary_from"),
        exact_mean_rounded(F.col("st"), F.col("nt")).cast("bigint").alias("avg_salary_to"))


# ------------------------------------------------------------ employer ranks

def _vacancies_per_employer(vac: DataFrame) -> DataFrame:
    return vac.where(F.col("employer_id").isNotNull()).groupBy("employer_id").agg(
        F.count(F.lit(1)).alias("cnt"))


def top_employers(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` employer names with most vacancies; namesakes under different ids merge."""
    jm = load(spark, source_dir)
    per_id = _vacancies_per_employer(jm.vacancies)
    per_name = (per_id.join(jm.employers, per_id.employer_id == jm.employers.id)
                .groupBy("name").agg(F.sum("cnt").alias("vacancies")))
    ranked = _ranked(per_name, [F.desc("vacancies"), F.asc("name")], k)
    return ranked.select("rank", "name", "vacancies")


def top_area_without_vacancies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Among areas no vacancy points to, the name with the most employers located there."""
    jm = load(spark, source_dir)
    used = jm.vacancies.where(F.col("area_id").isNotNull()).select(F.col("area_id").alias("id")).distinct()
    idle = jm.areas.join(used, "id", "left_anti")
    per_area = jm.employers.where(F.col("area").isNotNull()).groupBy("area").agg(F.count(F.lit(1)).alias("cnt"))
    per_name = (idle.join(per_area, idle.id == per_area.area)
                .groupBy(F.col("name").alias("area_name")).agg(F.sum("cnt").alias("employer_count")))
    return per_name.orderBy(F.desc("employer_count"), F.asc("area_name")).limit(1)


def widest_employer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employer name whose vacancies cover the most distinct areas."""
    jm = load(spark, source_dir)
    pairs = (jm.vacancies.where(F.col("employer_id").isNotNull() & F.col("area_id").isNotNull())
             .select("employer_id", "area_id").distinct())
    per_name = (pairs.join(jm.employers, pairs.employer_id == jm.employers.id)
                .groupBy(F.col("name").alias("employer_name"))
                .agg(F.count_distinct("area_id").alias("regions_count")))
    return per_name.orderBy(F.desc("regions_count"), F.asc("employer_name")).limit(1)


def employers_without_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct employers with no bridge row carrying an industry."""
    jm = load(spark, source_dir)
    linked = (jm.employer_industries.where(F.col("industry_id").isNotNull())
              .select(F.col("employer_id").alias("id")).distinct())
    return (jm.employers.where(F.col("id").isNotNull()).join(linked, "id", "left_anti")
            .agg(F.count_distinct("id").alias("n")))


def nth_employer_by_industries(spark: SparkSession, source_dir: str, links: int = 4,
                               position: int = 3) -> DataFrame:
    """The ``position``-th name, in binary order, among names with exactly ``links`` industry links."""
    jm = load(spark, source_dir)
    per_id = jm.employer_industries.groupBy("employer_id").agg(F.count("industry_id").alias("cnt"))
    per_name = (jm.employers.join(per_id, jm.employers.id == per_id.employer_id)
                .groupBy("name").agg(F.sum("cnt").alias("links")))
    kept = per_name.where(F.col("links") == links).select("name")
    return kept.orderBy("name").offset(position - 1).limit(1)


def employers_in_industry(spark: SparkSession, source_dir: str,
                          industry: str = SOFTWARE_INDUSTRY) -> DataFrame:
    """Distinct employer ids linked to the industry with this exact name."""
    jm = load(spark, source_dir)
    wanted = jm.industries.where(F.col("name") == industry).select(F.col("id").alias("industry_id")).distinct()
    return (jm.employer_industries.join(wanted, "industry_id", "left_semi")
            .agg(F.count_distinct("employer_id").alias("n")))


def employer_city_breakdown(spark: SparkSession, source_dir: str, employer: str | None = None,
                            towns: Sequence[str] | None = None, n_towns: int = 16) -> DataFrame:
    """One employer's vacancies in a list of towns, largest first, then a ``Total`` row.

    Towns are matched by name, so a vacancy counts once per ``areas`` row
    bearing its area's name.  Defaults: the top employer by vacancies and
    the ``n_towns`` area names with most vacancies.  Both defaults are
    joined as one-row / small tables, so nothing is collected to the driver.
    """
    jm = load(spark, source_dir)
    vac, emp, areas = jm.vacancies, jm.employers, jm.areas
    per_area = vac.where(F.col("area_id").isNotNull()).groupBy("area_id").agg(F.count(F.lit(1)).alias("cnt"))
    if employer is None:
        chosen_emp = top_employers(spark, source_dir, 1).select("name")
    else:
        chosen_emp = spark.createDataFrame([(employer,)], "name string")
    if towns is None:
        by_name = (per_area.join(areas, per_area.area_id == areas.id)
                   .groupBy("name").agg(F.sum("cnt").alias("cnt")))
        chosen_towns = by_name.orderBy(F.desc("cnt"), F.asc("name")).limit(n_towns).select("name")
    else:
        chosen_towns = spark.createDataFrame([(t,) for t in towns], "name string")
    emp_ids = emp.join(chosen_emp, "name", "left_semi").select(F.col("id").alias("employer_id"))
    own = (vac.join(emp_ids, "employer_id", "left_semi").where(F.col("area_id").isNotNull())
           .groupBy("area_id").agg(F.count(F.lit(1)).alias("cnt")))
    named = own.join(areas.select(F.col("id").alias("area_id"), "name"), "area_id")
    per_name = named.groupBy("name").agg(F.sum("cnt").alias("cnt"))
    multiplicity = areas.groupBy("name").agg(F.count(F.lit(1)).alias("copies"))
    detail = (per_name.join(chosen_towns, "name", "left_semi").join(multiplicity, "name")
              .select(F.col("name").alias("region"), (F.col("cnt") * F.col("copies")).alias("vacancy_count"))
              .where(F.col("vacancy_count") > 0))
    detail = _ranked(detail, [F.desc("vacancy_count"), F.asc("region")], name="position")
    total = detail.agg(
        (F.count(F.lit(1)) + F.lit(1)).cast("int").alias("position"),
        F.lit("Total").alias("region"),
        F.sum("vacancy_count").alias("vacancy_count"))
    return detail.select("position", "region", "vacancy_count").unionByName(total)


# ------------------------------------------------------------- title and skills

def data_vacancies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles mentioning data in English or Russian."""
    vac = load(spark, source_dir).vacancies
    return vac.where(contains_any(F.lower("name"), ["data", "данн"])).agg(F.count(F.lit(1)).alias("n"))


def junior_ds_vacancies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-science vacancies aimed at juniors."""
    vac = load(spark, source_dir).vacancies
    return vac.where(is_data_science() & is_junior()).agg(F.count(F.lit(1)).alias("n"))


def ds_sql_vacancies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-science vacancies whose skills mention SQL or Postgres."""
    vac = load(spark, source_dir).vacancies
    skills = F.lower("key_skills")
    return vac.where(is_data_science() & contains_any(skills, ["sql", "postgres"])).agg(
        F.count(F.lit(1)).alias("n"))


def ds_python_vacancies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-science vacancies whose skills mention Python."""
    vac = load(spark, source_dir).vacancies
    return vac.where(is_data_science() & contains_any(F.lower("key_skills"), ["python"])).agg(
        F.count(F.lit(1)).alias("n"))


def ds_skill_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean number of listed skills (tabs + 1, and tabs) for all and for non-junior DS vacancies."""
    vac = load(spark, source_dir).vacancies
    rows = vac.where(is_data_science() & F.col("key_skills").isNotNull() & (F.trim("key_skills") != ""))
    t = tab_count("key_skills").cast("decimal(38,0)")
    nj = is_non_junior()
    agg = rows.agg(
        F.sum(t).alias("t"), F.count(F.lit(1)).alias("n"),
        F.sum(F.when(nj, t)).alias("tj"), F.count_if(nj).alias("nj"))

    def mean2(total: Column, n: Column) -> Column:
        return exact_mean_rounded(F.coalesce(total, F.lit(0)), n, 2).cast("decimal(20,2)")

    return agg.select(
        mean2(F.col("t") + F.col("n"), F.col("n")).alias("all_p1"),
        mean2(F.col("t"), F.col("n")).alias("all_no_p1"),
        mean2(F.col("tj") + F.col("nj"), F.col("nj")).alias("nojunior_p1"),
        mean2(F.col("tj"), F.col("nj")).alias("nojunior_no_p1"))


def ds_salary_by_experience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean salary midpoint of non-junior DS vacancies per trimmed experience, ``floor(mean + 0.5)``."""
    vac = load(spark, source_dir).vacancies
    rows = vac.where(is_data_science() & is_non_junior() & any_present("salary_from", "salary_to"))
    agg = rows.groupBy(F.trim("experience").alias("experience")).agg(
        F.sum(doubled_midpoint("salary_from", "salary_to")).alias("s2"), F.count(F.lit(1)).alias("n"))
    # floor(s2 / (2n) + 1/2) = floor((s2 + n) / 2n), in exact integer arithmetic
    avg = floor_div(F.col("s2") + F.col("n"), F.col("n") * F.lit(2)).cast("bigint")
    return agg.select("experience", avg.alias("avg_salary"))


def vacancy_salary_quantiles_approx(spark: SparkSession, source_dir: str,
                                    probs: Sequence[float] = (0.25, 0.5, 0.75),
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate midpoint quartiles per trimmed experience (NULL its own group), exact n.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches map-side, so no group is ever buffered whole; rank error is at
    most n / accuracy.
    """
    vac = load(spark, source_dir).vacancies
    mid = F.coalesce((F.col("salary_from") + F.col("salary_to")) / F.lit(2.0),
                     F.col("salary_from").cast("double"), F.col("salary_to").cast("double"))
    rows = vac.where(any_present("salary_from", "salary_to")).select(
        F.trim("experience").alias("experience"), mid.alias("mid"))
    qs = F.array(*[F.lit(float(p)) for p in probs])
    agg = rows.groupBy("experience").agg(
        F.percentile_approx("mid", qs, accuracy).alias("vals"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        "experience", F.inline(F.arrays_zip(qs.alias("p"), F.col("vals").alias("value"))), "n")


# ------------------------------------------------------- skills and areas

def listed_skills() -> Column:
    """The distinct skills of a vacancy in lower case, without outer spaces and empty parts."""
    parts = F.transform(F.split("key_skills", "\t"), lambda part: F.trim(F.lower(part)))
    return F.array_distinct(F.array_remove(parts, ""))


def skill_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listed skill: vacancies that ask for it, their share and the exact median salary offered.

    Skills are compared in lower case without outer spaces; a skill repeated in one vacancy counts
    once.  The share is of all vacancies that list any skill.
    """
    listing = load(spark, source_dir).vacancies.select(
        listed_skills().alias("skills"), range_midpoint("salary_from", "salary_to").alias("salary")).where(F.size("skills") > 0)
    asked = listing.select(F.explode("skills").alias("skill"), "salary")
    counts = asked.groupBy("skill").agg(F.count(F.lit(1)).alias("vacancies"), F.count("salary").alias("with_salary"))
    medians = exact_quantiles(asked, "salary", [0.5], ["skill"]).select("skill", F.col("value").alias("median_salary"))
    total = listing.agg(F.count(F.lit(1))).scalar()
    return counts.join(medians, "skill", "left").select(
        "skill", "vacancies", (F.col("vacancies") / total).alias("share"), "with_salary", "median_salary")


def skill_combinations(spark: SparkSession, source_dir: str, share: str = "0.003") -> DataFrame:
    """Skills that vacancies ask for together, and how much more often than by chance.

    Sets of any size that at least 5 vacancies and ``share`` of all vacancies with skills list.
    """
    sets = frequent_sets(load(spark, source_dir).vacancies.select(listed_skills().alias("skills")), "skills", share)
    return sets.select(F.array_join("members", "\t").alias("skills"), "size", F.col("n").alias("vacancies"), "share", "lift")


def area_vacancy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vacancies and mean salary of every country, region and town, all areas below included.

    Vacancies are counted per area first; salaries are added up as whole numbers (twice the
    midpoint), so the mean does not depend on the order of the sums.
    """
    jm = load(spark, source_dir)
    own = jm.vacancies.where(F.col("area_id").isNotNull()).groupBy(F.col("area_id").alias("id")).agg(
        F.count(F.lit(1)).alias("vacancies"), F.count_if(any_present("salary_from", "salary_to")).alias("with_salary"),
        F.sum(doubled_midpoint("salary_from", "salary_to")).alias("doubled"))
    figures = ["vacancies", "with_salary", "doubled"]
    nodes = jm.areas.select("id", F.col("parent_id").alias("parent")).join(own, "id", "left").fillna(0, figures)
    mean = F.try_divide(F.col("doubled").cast("double"), F.lit(2.0) * F.col("with_salary"))
    return jm.areas.select("id", "name").join(roll_up(nodes, figures), "id").select(
        F.col("id").alias("area_id"), "name", "vacancies", "with_salary", mean.alias("avg_salary"))


# ----------------------------------------------------------------- snapshot

def _check_rows(name: str, df: DataFrame, keys: Sequence[str],
                refs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """rows, null_keys, repeated_keys and dangling_refs for one table, as long rows."""
    null_key = None
    for k in keys:
        term = F.col(k).isNull()
        null_key = term if null_key is None else null_key | term
    def row(check: str, value: Column, frame: DataFrame) -> DataFrame:
        return frame.agg(value.cast("bigint").alias("value")).select(
            F.lit(name).alias("table_name"), F.lit(check).alias("check"), "value")

    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    parts = [
        row("rows", F.count(F.lit(1)), df),
        row("null_keys", F.count_if(null_key), df),
        row("repeated_keys", F.coalesce(F.sum(F.col("c") - 1), F.lit(0)), counted),
    ]
    dangling = None
    for col, target, target_col in refs:
        ids = target.where(F.col(target_col).isNotNull()).select(F.col(target_col).alias(col)).distinct()
        missing = df.where(F.col(col).isNotNull()).join(ids, col, "left_anti").select(F.lit(1).alias("d"))
        dangling = missing if dangling is None else dangling.unionByName(missing)
    if dangling is None:
        parts.append(df.sparkSession.createDataFrame(
            [(name, "dangling_refs", 0)], "table_name string, check string, value bigint"))
    else:
        parts.append(row("dangling_refs", F.count(F.lit(1)), dangling))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def job_market_checks(jm: JobMarket) -> DataFrame:
    """Key and reference checks of a snapshot: one row per table and check."""
    v, e, a, i, ei = jm.vacancies, jm.employers, jm.areas, jm.industries, jm.employer_industries
    parts = [
        _check_rows("vacancies", v, ["id"], [("employer_id", e, "id"), ("area_id", a, "id")]),
        _check_rows("employers", e, ["id"], [("area", a, "id")]),
        _check_rows("areas", a, ["id"], [("parent_id", a, "id")]),
        _check_rows("industries", i, ["id"], []),
        _check_rows("employer_industries", ei, ["employer_id", "industry_id"],
                    [("employer_id", e, "id"), ("industry_id", i, "id")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_snapshot(jm: JobMarket, target: str) -> DataFrame:
    """Write the five tables unchanged under ``target`` with the check rows beside them."""
    for name in TABLES:
        getattr(jm, name).write.mode("overwrite").parquet(f"{target}/{name}")
    checks = job_market_checks(jm)
    checks.write.mode("overwrite").parquet(f"{target}/quality_checks")
    return jm.vacancies.sparkSession.read.parquet(f"{target}/quality_checks")


def job_market_load(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the five tables with declared schemas, check keys and references, publish a snapshot."""
    jm = load(spark, source_dir)
    return publish_snapshot(jm, target or work_dir(spark, "job_market_snapshot"))


def job_market_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every job-market answer over one snapshot, as ``(question, position, answer)`` rows.

    ``answer`` is the JSON text of one result row; ``position`` orders the
    rows of multi-row answers.
    """
    questions = [
        ("vacancy_count", vacancy_count), ("employer_count", employer_count),
        ("area_count", area_count), ("industry_count", industry_count),
        ("vacancies_with_salary", vacancies_with_salary), ("average_salary_bounds", average_salary_bounds),
        ("top_employers", top_employers), ("top_area_without_vacancies", top_area_without_vacancies),
        ("widest_employer", widest_employer), ("employers_without_industry", employers_without_industry),
        ("nth_employer_by_industries", nth_employer_by_industries),
        ("employers_in_industry", employers_in_industry),
        ("employer_city_breakdown", employer_city_breakdown), ("data_vacancies", data_vacancies),
        ("junior_ds_vacancies", junior_ds_vacancies), ("ds_sql_vacancies", ds_sql_vacancies),
        ("ds_python_vacancies", ds_python_vacancies), ("ds_skill_counts", ds_skill_counts),
        ("ds_salary_by_experience", ds_salary_by_experience),
    ]
    sheet = None
    for number, (name, fn) in enumerate(questions, start=1):
        res = fn(spark, source_dir)
        cols = res.columns
        # Every answer is one figure or a short list, so one task can number its rows.
        numbered = res.withColumn("__position", F.row_number().over(Window.orderBy(*cols)))
        part = numbered.select(
            F.lit(number).alias("number"), F.lit(name).alias("question"),
            F.col("__position").cast("int").alias("position"),
            F.to_json(F.struct(*cols)).alias("answer"))
        sheet = part if sheet is None else sheet.unionByName(part)
    return sheet


# ------------------------------------------------------------ reference SQL

_DS_SQL = """(lower(name) LIKE '%data scientist%' OR lower(name) LIKE '%data science%'
  OR lower(name) LIKE '%исследователь данных%' OR lower(name) LIKE '%machine learning%'
  OR lower(name) LIKE '%машинн%обучен%' OR (lower(name) LIKE '%ml%' AND lower(name) NOT LIKE '%html%'))"""
_NON_JUNIOR_SQL = """(lower(name) NOT LIKE '%junior%' AND trim(experience) <> 'Нет опыта'
  AND trim(employment) <> 'Стажировка')"""

VACANCY_COUNT_SQL = "SELECT count(*) AS n FROM vacancies"
EMPLOYER_COUNT_SQL = "SELECT count(*) AS n FROM employers"
AREA_COUNT_SQL = "SELECT count(*) AS n FROM areas"
INDUSTRY_COUNT_SQL = "SELECT count(*) AS n FROM industries"
VACANCIES_WITH_SALARY_SQL = (
    "SELECT count(*) AS n FROM vacancies WHERE salary_from IS NOT NULL OR salary_to IS NOT NULL")
AVERAGE_SALARY_BOUNDS_SQL = """
SELECT CAST(CASE WHEN count(salary_from) > 0
            THEN (2 * sum(salary_from) + count(salary_from)) // (2 * count(salary_from)) END AS BIGINT)
         AS avg_salary_from,
       CAST(CASE WHEN count(salary_to) > 0
            THEN (2 * sum(salary_to) + count(salary_to)) // (2 * count(salary_to)) END AS BIGINT)
         AS avg_salary_to
FROM vacancies"""
TOP_EMPLOYERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY vacancies DESC, name) AS INTEGER) AS rank, name, vacancies
FROM (SELECT e.name, count(*) AS vacancies FROM vacancies v JOIN employers e ON v.employer_id = e.id
      GROUP BY e.name ORDER BY vacancies DESC, e.name LIMIT 5) t"""
TOP_AREA_WITHOUT_VACANCIES_SQL = """
SELECT a.name AS area_name, count(*) AS employer_count
FROM areas a JOIN employers e ON e.area = a.id
WHERE a.id NOT IN (SELECT area_id FROM vacancies WHERE area_id IS NOT NULL)
GROUP BY a.name ORDER BY employer_count DESC, area_name LIMIT 1"""
WIDEST_EMPLOYER_SQL = """
SELECT e.name AS employer_name, count(DISTINCT v.area_id) AS regions_count
FROM vacancies v JOIN employers e ON v.employer_id = e.id
GROUP BY e.name ORDER BY regions_count DESC, employer_name LIMIT 1"""
EMPLOYERS_WITHOUT_INDUSTRY_SQL = """
SELECT count(DISTINCT e.id) AS n FROM employers e
WHERE NOT EXISTS (SELECT 1 FROM employer_industries ei
                  WHERE ei.employer_id = e.id AND ei.industry_id IS NOT NULL)"""
NTH_EMPLOYER_BY_INDUSTRIES_SQL = """
SELECT name FROM (SELECT e.name, count(ei.industry_id) AS links
                  FROM employers e JOIN employer_industries ei ON e.id = ei.employer_id GROUP BY e.name)
WHERE links = 4 ORDER BY name OFFSET 2 LIMIT 1"""
EMPLOYERS_IN_INDUSTRY_SQL = """
SELECT count(DISTINCT ei.employer_id) AS n FROM employer_industries ei
JOIN industries i ON ei.industry_id = i.id WHERE i.name = 'Разработка программного обеспечения'"""
EMPLOYER_CITY_BREAKDOWN_SQL = """
WITH top_employer AS (
  SELECT e.name FROM vacancies v JOIN employers e ON v.employer_id = e.id
  GROUP BY e.name ORDER BY count(*) DESC, e.name LIMIT 1),
towns AS (
  SELECT a.name FROM vacancies v JOIN areas a ON v.area_id = a.id
  GROUP BY a.name ORDER BY count(*) DESC, a.name LIMIT 16),
detail AS (
  SELECT a2.name AS region, count(*) AS vacancy_count
  FROM vacancies v JOIN employers e ON v.employer_id = e.id
  JOIN areas a ON v.area_id = a.id JOIN areas a2 ON a2.name = a.name
  WHERE e.name IN (SELECT name FROM top_employer) AND a2.name IN (SELECT name FROM towns)
  GROUP BY a2.name),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY vacancy_count DESC, region) AS INTEGER) AS position,
         region, vacancy_count FROM detail)
SELECT position, region, vacancy_count FROM ranked
UNION ALL
SELECT CAST(count(*) + 1 AS INTEGER), 'Total', CAST(sum(vacancy_count) AS BIGINT) FROM ranked"""
DATA_VACANCIES_SQL = (
    "SELECT count(*) AS n FROM vacancies WHERE lower(name) LIKE '%data%' OR lower(name) LIKE '%данн%'")
JUNIOR_DS_VACANCIES_SQL = f"""
SELECT count(*) AS n FROM vacancies WHERE {_DS_SQL}
  AND (lower(name) LIKE '%junior%' OR experience = 'Нет опыта' OR employment = 'Стажировка')"""
DS_SQL_VACANCIES_SQL = f"""
SELECT count(*) AS n FROM vacancies WHERE {_DS_SQL}
  AND (lower(key_skills) LIKE '%sql%' OR lower(key_skills) LIKE '%postgres%')"""
DS_PYTHON_VACANCIES_SQL = f"""
SELECT count(*) AS n FROM vacancies WHERE {_DS_SQL} AND lower(key_skills) LIKE '%python%'"""
DS_SKILL_COUNTS_SQL = f"""
WITH r AS (
  SELECT length(key_skills) - length(replace(key_skills, chr(9), '')) AS t, {_NON_JUNIOR_SQL} AS nj
  FROM vacancies WHERE {_DS_SQL} AND key_skills IS NOT NULL AND trim(key_skills) <> ''),
a AS (SELECT sum(t) AS t, count(*) AS n, sum(CASE WHEN nj THEN t END) AS tj,
             count(CASE WHEN nj THEN 1 END) AS nj FROM r)
SELECT CAST(CAST(CASE WHEN n > 0 THEN (200 * (t + n) + n) // (2 * n) END AS DECIMAL(20,2)) * 0.01
            AS DECIMAL(20,2)) AS all_p1,
       CAST(CAST(CASE WHEN n > 0 THEN (200 * t + n) // (2 * n) END AS DECIMAL(20,2)) * 0.01
            AS DECIMAL(20,2)) AS all_no_p1,
       CAST(CAST(CASE WHEN nj > 0 THEN (200 * (coalesce(tj, 0) + nj) + nj) // (2 * nj) END AS DECIMAL(20,2))
            * 0.01 AS DECIMAL(20,2)) AS nojunior_p1,
       CAST(CAST(CASE WHEN nj > 0 THEN (200 * coalesce(tj, 0) + nj) // (2 * nj) END AS DECIMAL(20,2))
            * 0.01 AS DECIMAL(20,2)) AS nojunior_no_p1
FROM a"""
DS_SALARY_BY_EXPERIENCE_SQL = f"""
SELECT trim(experience) AS experience,
       CAST((sum(coalesce(salary_from + salary_to, 2 * salary_from, 2 * salary_to)) + count(*))
            // (2 * count(*)) AS BIGINT) AS avg_salary
FROM vacancies
WHERE {_DS_SQL} AND {_NON_JUNIOR_SQL} AND (salary_from IS NOT NULL OR salary_to IS NOT NULL)
GROUP BY trim(experience)"""
JOB_MARKET_LOAD_SQL = """
WITH checks AS (
  SELECT 'vacancies' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_keys,
         count(*) - count(DISTINCT id) - CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END
           AS repeated_keys,
         (SELECT count(*) FROM vacancies v WHERE employer_id IS NOT NULL
            AND employer_id NOT IN (SELECT id FROM employers WHERE id IS NOT NULL))
         + (SELECT count(*) FROM vacancies v WHERE area_id IS NOT NULL
            AND area_id NOT IN (SELECT id FROM areas WHERE id IS NOT NULL)) AS dangling_refs
  FROM vacancies
  UNION ALL
  SELECT 'employers', count(*), count(*) FILTER (WHERE id IS NULL),
         count(*) - count(DISTINCT id) - CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END,
         (SELECT count(*) FROM employers WHERE area IS NOT NULL
            AND area NOT IN (SELECT id FROM areas WHERE id IS NOT NULL))
  FROM employers
  UNION ALL
  SELECT 'areas', count(*), count(*) FILTER (WHERE id IS NULL),
         count(*) - count(DISTINCT id) - CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END,
         (SELECT count(*) FROM areas WHERE parent_id IS NOT NULL
            AND parent_id NOT IN (SELECT id FROM areas WHERE id IS NOT NULL))
  FROM areas
  UNION ALL
  SELECT 'industries', count(*), count(*) FILTER (WHERE id IS NULL),
         count(*) - count(DISTINCT id) - CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END, 0
  FROM industries
  UNION ALL
  SELECT 'employer_industries', count(*),
         count(*) FILTER (WHERE employer_id IS NULL OR industry_id IS NULL),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT employer_id, industry_id FROM employer_industries)),
         (SELECT count(*) FROM employer_industries WHERE employer_id IS NOT NULL
            AND employer_id NOT IN (SELECT id FROM employers WHERE id IS NOT NULL))
         + (SELECT count(*) FROM employer_industries WHERE industry_id IS NOT NULL
            AND industry_id NOT IN (SELECT id FROM industries WHERE id IS NOT NULL))
  FROM employer_industries)
SELECT table_name, c."check", CAST(c.value AS BIGINT) AS value
FROM checks, LATERAL (VALUES ('rows', rows), ('null_keys', null_keys),
                             ('repeated_keys', repeated_keys), ('dangling_refs', dangling_refs)) c("check", value)"""


SKILL_DEMAND_SQL = """
WITH parts AS (
  SELECT id, trim(lower(unnest(string_split(key_skills, chr(9))))) AS skill,
         coalesce((salary_from + salary_to) / 2.0, salary_from, salary_to)::DOUBLE AS salary
  FROM vacancies),
asked AS (SELECT DISTINCT * FROM parts WHERE skill <> '')
SELECT skill, count(*) AS vacancies, count(*) / (SELECT count(DISTINCT id) FROM asked) AS share,
       count(salary) AS with_salary, quantile_cont(salary, 0.5) AS median_salary
FROM asked GROUP BY skill"""

AREA_VACANCY_ROLLUP_SQL = """
WITH RECURSIVE covers(low, area) AS (
  SELECT id, id FROM areas
  UNION
  SELECT low, parent_id FROM covers JOIN areas ON area = id WHERE parent_id IN (SELECT id FROM areas)),
salaries AS (SELECT area_id, coalesce((salary_from + salary_to) / 2.0, salary_from, salary_to)::DOUBLE AS salary FROM vacancies)
SELECT a.id AS area_id, a.name, count(v.area_id) AS vacancies, count(v.salary) AS with_salary, avg(v.salary) AS avg_salary
FROM areas a JOIN covers c ON c.area = a.id LEFT JOIN salaries v ON v.area_id = c.low
GROUP BY a.id, a.name"""
