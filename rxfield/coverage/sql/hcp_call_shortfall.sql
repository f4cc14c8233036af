-- The calls still owed to each under-served prescriber.
SELECT *, ideal_calls - call_count AS shortfall FROM hcp_cadence WHERE shortfall > 0
