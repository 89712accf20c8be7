"""Public holiday and campaign calendars, each with one row per date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from doorstep.functions.dates import each_day
from doorstep.functions.parsing import split_json_array, parse_date, parse_json
from doorstep.functions.sql import pushdown_barrier, literal, aliased_columns
from doorstep.operators.picks import get_min_rows

COUNTRY_CODE = "BR"

# Schema of each element in a holiday API response, limited to the fields used here.
_ELEMENT_TYPE = (
    "struct<date: string, localName: string, name: string, countryCode: string>"
)


def holiday_entries(responses: DataFrame) -> DataFrame:
    """Explode each year's latest usable response, flagging invalid entries in ``problem``.

    A response is usable if it has status 200 and its body is a non-empty JSON array. A year with
    none yields a single row with ``problem`` set to ``no_usable_response``.
    """
    elements = f"transform({split_json_array('body')}, text -> {parse_json('text', _ELEMENT_TYPE)})"
    parsed = responses.selectExpr("*", f"{pushdown_barrier(elements)} AS elements")
    latest_responses = parsed.groupBy("holiday_year").agg(*aliased_columns(elements="""
                max_by(elements, struct(fetched_at, response_id))
                FILTER (WHERE status_code = 200 AND size(elements) > 0)"""))
    entries = latest_responses.selectExpr(
        "*", "explode_outer(elements) AS element"
    ).selectExpr(
        "holiday_year",
        "elements IS NOT NULL AS is_answered",
        f"{parse_date('element.date')} AS holiday_date",
        "element.localName AS local_name",
        "element.name AS english_name",
        "element.countryCode AS country_code",
    )
    return entries.selectExpr(
        "* EXCEPT (is_answered)",
        f"""CASE WHEN NOT is_answered THEN 'no_usable_response'
                 WHEN holiday_date IS NULL THEN 'bad_date'
                 WHEN local_name IS NULL OR english_name IS NULL THEN 'missing_name'
                 WHEN country_code IS DISTINCT FROM {literal(COUNTRY_CODE)} THEN 'other_country'
            END AS problem""",
    )


def holidays(entries: DataFrame) -> DataFrame:
    """Deduplicate valid holidays by date, keeping the one whose names sort first."""
    columns = ["local_name", "english_name", "country_code"]
    return get_min_rows(entries.where("problem IS NULL"), ["holiday_date"], columns)


def campaign_days(campaigns: DataFrame) -> DataFrame:
    """Expand campaigns to one row per date.

    Where campaigns overlap, the one with the latest start date is kept. ``claims`` counts the
    campaigns covering each date.
    """
    days = campaigns.selectExpr(
        "*", f"explode({each_day('start_date', 'end_date')}) AS event_date"
    )
    return days.groupBy("event_date").agg(
        *aliased_columns(
            event_name="min_by(event_name, struct(-unix_date(start_date), event_name))",
            claims="count(*)",
        )
    )


def with_day_names(
    df: DataFrame, date_col: str, holiday_dates: DataFrame, campaign_dates: DataFrame
) -> DataFrame:
    """Add the ``event_name`` and ``holiday_name`` for each row's date.

    Both lookup tables are broadcast. They have one row per date, so they don't grow with sales.
    """
    for lookup in (
        campaign_dates.selectExpr("event_date AS named_day", "event_name"),
        holiday_dates.selectExpr(
            "holiday_date AS named_day", "local_name AS holiday_name"
        ),
    ):
        df = df.join(broadcast(lookup), expr(f"{date_col} = named_day"), "left").drop(
            "named_day"
        )
    return df
