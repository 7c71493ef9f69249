"""DuckDB reference SQL for the queries in :mod:`foliowalk.plans.saved_runs`."""

from foliowalk.plans.inputs_sql import POINTS_CTE

_LOSSES_CTE = f"""{POINTS_CTE},
spans AS (SELECT run_id, min(trade_date) AS first_day, max(trade_date) AS last_day FROM points GROUP BY run_id),
starts AS (
    SELECT run_id, trial_id, value AS opening FROM points JOIN spans USING (run_id) WHERE trade_date = first_day),
losses AS (
    SELECT run_id, trial_id, (opening - value) / opening AS loss
    FROM points JOIN spans USING (run_id) JOIN starts USING (run_id, trial_id) WHERE trade_date = last_day)"""

WRITE_PATHS = """
SELECT run_id, trial_id, trade_date, market_value AS value,
       row_number() OVER (PARTITION BY run_id ORDER BY trial_id, trade_date) AS line_no
FROM (SELECT DISTINCT * FROM value_paths WHERE isfinite(market_value))"""

INCOMPLETE_TRIALS = f"""
WITH {POINTS_CTE},
expected AS (
    SELECT * FROM (SELECT DISTINCT run_id, trial_id FROM value_paths)
    JOIN (SELECT DISTINCT run_id, trade_date FROM value_paths) USING (run_id)),
trials AS (
    SELECT run_id, trial_id, count(*) FILTER (value IS NULL)::INT AS n_missing,
           min(trade_date) FILTER (value IS NULL) AS first_missing
    FROM expected LEFT JOIN points USING (run_id, trial_id, trade_date) GROUP BY ALL)
SELECT *, coalesce(trial_id - lag(trial_id) OVER (PARTITION BY run_id ORDER BY trial_id) - 1, 0) AS n_skipped
FROM trials QUALIFY n_missing > 0 OR n_skipped > 0"""

PATH_BANDS = f"""
WITH {POINTS_CTE}
SELECT run_id, trade_date, count(*) AS n_trials, avg(value) AS mean_value, stddev_samp(value) AS sd_value,
       min(value) AS min_value, quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.95) AS p95, max(value) AS max_value
FROM points GROUP BY ALL"""

TRIAL_DRAWDOWNS = f"""
WITH {POINTS_CTE},
peaks AS (SELECT *, max(value) OVER (PARTITION BY run_id, trial_id ORDER BY trade_date) AS peak FROM points),
troughs AS (
    SELECT run_id, trial_id, peak, (peak - value) / peak AS max_drawdown,
           if(value < peak, trade_date, NULL) AS trough_date
    FROM peaks QUALIFY row_number() OVER (PARTITION BY run_id, trial_id ORDER BY max_drawdown DESC, trade_date) = 1)
SELECT run_id, trial_id, max_drawdown, min(trade_date) FILTER (value = peak AND max_drawdown > 0) AS peak_date,
       trough_date, min(trade_date) FILTER (trade_date > trough_date AND value >= peak) AS recovery_date
FROM troughs JOIN points USING (run_id, trial_id) GROUP BY run_id, trial_id, max_drawdown, trough_date"""

LOSS_BREACH_CURVE = f"""
WITH {_LOSSES_CTE},
breaches AS (
    SELECT run_id, trial_id, min(trade_date) FILTER ((value - opening) / opening <= -0.1::DOUBLE) AS breached_on
    FROM starts JOIN points USING (run_id, trial_id) GROUP BY ALL)
SELECT run_id, trade_date, count(*) AS n_trials, count(*) FILTER (breached_on = trade_date) AS n_new,
       count(*) FILTER (breached_on <= trade_date) AS n_breached, n_breached / n_trials AS breach_share
FROM (SELECT DISTINCT run_id, trade_date FROM points) JOIN breaches USING (run_id) GROUP BY run_id, trade_date"""

SAMPLE_TRIALS = f"""
WITH {POINTS_CTE},
kept AS (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS n FROM (SELECT DISTINCT run_id, trial_id FROM points)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY md5(concat_ws('|', 42, run_id, trial_id)), trial_id) <= 20)
SELECT points.*, n / least(n, 20) AS weight FROM points JOIN kept USING (run_id, trial_id)"""

WORST_TRIALS = f"""
WITH {_LOSSES_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY loss DESC, trial_id)::INT AS loss_rank FROM losses)
SELECT points.*, loss_rank, loss FROM points JOIN ranked USING (run_id, trial_id) WHERE loss_rank <= 10"""

RUN_VALUE_AT_RISK = f"""
WITH {_LOSSES_CTE},
runs AS (
    SELECT run_id, count(*) AS n_trials, avg(loss) AS mean_loss, avg((loss > 0)::INT) AS loss_share,
           list(loss ORDER BY loss DESC) AS worst, ceil(n_trials / 20)::INT AS k95, ceil(n_trials / 100)::INT AS k99
    FROM losses GROUP BY run_id)
SELECT run_id, n_trials, mean_loss, loss_share, worst[k95] AS var95, list_avg(worst[1:k95]) AS es95,
       worst[k99] AS var99, list_avg(worst[1:k99]) AS es99
FROM runs"""

LOSS_HISTOGRAM = f"""
WITH {_LOSSES_CTE},
stepped AS (SELECT run_id, floor(100 * loss)::BIGINT AS loss_pct FROM losses)
SELECT DISTINCT run_id, loss_pct, count(*) OVER (PARTITION BY run_id, loss_pct) AS n_trials,
       n_trials / count(*) OVER (PARTITION BY run_id) AS share,
       cume_dist() OVER (PARTITION BY run_id ORDER BY loss_pct DESC) AS tail_share
FROM stepped"""

TRIAL_CONVERGENCE = f"""
WITH {_LOSSES_CTE}
SELECT run_id, trial_id, count(*) OVER so_far AS n_trials, avg(loss) OVER so_far AS mean_loss,
       stddev_samp(loss) OVER so_far / sqrt(n_trials) AS std_error
FROM losses WINDOW so_far AS (PARTITION BY run_id ORDER BY trial_id)"""

LOSS_TAIL_FIT = f"""
WITH {_LOSSES_CTE},
edges AS (
    SELECT run_id, count(*) AS n, list(loss ORDER BY loss DESC)[n // 10 + 1] AS threshold FROM losses GROUP BY run_id),
excesses AS (SELECT *, if(loss > threshold, loss - threshold, NULL) AS excess FROM losses JOIN edges USING (run_id)),
moments AS (
    SELECT run_id, n, threshold, count(excess) AS n_tail, avg(excess) AS m,
           if(min(excess) < max(excess), var_samp(excess), NULL) AS v
    FROM excesses GROUP BY ALL)
SELECT run_id, threshold, n_tail, (1 - m * m / v) / 2 AS shape, m * (1 + m * m / v) / 2 AS scale,
       threshold + scale * if(shape = 0, ln(1000 * nullif(n_tail, 0) / n), (pow(1000 * n_tail / n, shape) - 1) / shape)
       AS var999
FROM moments"""
