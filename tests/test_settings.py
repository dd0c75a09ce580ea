from datetime import date

import pytest

from leadline import Period, Settings
from leadline.ads.series import ad_presets
from leadline.periods import calendar_presets
from tests.rows import day


def test_weeks_start_on_sunday():
    presets = calendar_presets(day("07-19"))
    assert presets["this_week"] == Period(day("07-19"), day("07-19"))
    assert presets["last_week"] == Period(day("07-12"), day("07-18"))


def test_last_month_crosses_year_boundary():
    last_month = calendar_presets(day("01-31"))["last_month"]
    assert last_month == Period(date(2025, 12, 1), date(2025, 12, 31))


def test_ad_presets_are_one_day_longer_than_calendar_presets():
    settings = Settings(as_of=day("07-21"))
    assert len(calendar_presets(settings.as_of)["last_7"].days()) == 7
    assert len(ad_presets(settings)["last_7"].days()) == 8
    assert ad_presets(settings)["matured"] == Period(day("06-30"), day("07-13"))


def test_period_expands_to_whole_months():
    period = Period.spanning(date(2024, 2, 3), date(2024, 1, 31))
    assert period.whole_months() == Period(date(2024, 1, 1), date(2024, 2, 29))


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Period(day("07-02"), day("07-01"))


def test_toml_file_overrides_only_specified_settings(tmp_path):
    path = tmp_path / "rules.toml"
    path.write_text(
        "history_start = 2025-06-01\n[ads]\nscale_below = 500\n[crm]\nno_show = [7]"
    )
    settings = Settings.from_toml(str(path))
    assert (settings.ads.scale_below, settings.ads.cut_above) == (500, 1500)
    assert settings.crm.no_show == (7,)
    assert settings.history_period.start == date(2025, 6, 1)


def test_unknown_setting_is_rejected(tmp_path):
    path = tmp_path / "rules.toml"
    path.write_text("[ads]\nscale_under = 500")
    with pytest.raises(ValueError, match="scale_under"):
        Settings.from_toml(str(path))
