"""Report headings stand in line with the fields below them."""

from immostat.operators import reports


def test_headings_follow_the_field_widths():
    for header, widths in ((reports.ranking_header((2025, 10), 22), reports.RANKING_WIDTHS), (reports.trend_header((2025, 1)), reports.TREND_WIDTHS)):
        title, names, rule = header
        assert [len(x) for x in names.split(" | ")] == [len(x) for x in rule.split("-+-")] == list(widths)
    assert title == "Price per m2 trend (2025-01 vs 2024-12)"
