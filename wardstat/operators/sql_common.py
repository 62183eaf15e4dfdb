"""SQL building blocks for the plain-SQL statements that state what each operator computes.

Each operator module keeps, next to its DataFrame code, a plain SQL
statement of what it computes over the raw tables (``patients``,
``encounters``, ...).  The statements are written for DuckDB, which the
tests use as an independent engine to check the Spark results.
"""

# Keyed parents: identical repeated rows once; every row of an Id whose rows
# differ is left out.
KEYED_CTES = """
keyed_encounters AS (
    SELECT * FROM (SELECT DISTINCT * FROM encounters) AS d
    WHERE Id IN (SELECT Id FROM (SELECT DISTINCT * FROM encounters) AS x
                 GROUP BY Id HAVING count(*) = 1)
),
keyed_patients AS (
    SELECT * FROM (SELECT DISTINCT * FROM patients) AS d
    WHERE Id IN (SELECT Id FROM (SELECT DISTINCT * FROM patients) AS x
                 GROUP BY Id HAVING count(*) = 1)
)"""

# Exact elapsed fractional days between two timestamps.
def sql_days(a: str, b: str) -> str:
    return f"((epoch_us({b}) - epoch_us({a})) / 86400000000.0)"


# The UTC calendar date of a timestamp.
def sql_utc_date(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000.0) AS INTEGER))"


# Round half away from zero of scale * num / den (den positive) to ``places``
# decimals, in exact integer arithmetic.
def sql_ratio_rounded(num: str, den: str, places: int, scale: int = 1) -> str:
    f = 10 ** places
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (f"(CAST(sign({n}) * ((2 * abs({n}) * {scale * f} + {d}) // (2 * {d})) AS DOUBLE) / {f})")


# Exact mean of a DECIMAL(38, 18) sum over ``n`` rows, rounded half away from zero.
def sql_decimal_mean_rounded(decimal_sum: str, n: str, places: int, scale_digits: int = 18) -> str:
    unit = 10 ** scale_digits
    return sql_ratio_rounded(f"({decimal_sum}) * {unit}", f"CAST({n} AS HUGEINT) * {unit}", places)
