-- The logged steps of known runs, with their run's agent in upper case.
SELECT s.*, upper(agent) AS agent, trial, symbol, started_at
FROM step_traces s JOIN strategy_runs USING (run_id)
