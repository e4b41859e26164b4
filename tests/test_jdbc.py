"""JDBC statement text (no database is started by the tests)."""

from almanac.sources import jdbc


def test_upsert_statement_replaces_whole_row():
    sql = jdbc.upsert_statement("daily_weather", "daily_weather_staging")
    assert sql.startswith("INSERT INTO daily_weather (location_id, date, temp_max")
    assert "FROM daily_weather_staging" in sql
    assert "ON CONFLICT (location_id, date) DO UPDATE SET temp_max = EXCLUDED.temp_max" in sql
    assert "fetched_at = EXCLUDED.fetched_at" in sql
    assert "location_id = EXCLUDED" not in sql and "COALESCE" not in sql.upper()
