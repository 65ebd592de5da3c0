SELECT
    experiment_id, criterion, count(*) OVER (PARTITION BY experiment_id, criterion) AS candidates,
    run_id, lambda_inv, soft_limit, trial, pnl, sharpe
FROM (SELECT *, unnest(['pnl', 'sharpe']) AS criterion FROM {{risk_sweep_results}} WHERE pnl > 0)
QUALIFY row_number() OVER (
    PARTITION BY experiment_id, criterion
    ORDER BY if(criterion = 'pnl', pnl, sharpe) DESC, lambda_inv, soft_limit, trial
) = 1
