SELECT DISTINCT id, instance_id, ts, activity, result, operator_no FROM flow_log
