"""The command-line entry runs a job against a fresh destination."""

from panelcast.__main__ import main


def test_cli_publish_backtest(spark, sf0001, scratch):
    out = main(["publish-backtest", sf0001, scratch])
    assert out["pred_rows"] > 0 and out["coef_rows"] > 0
