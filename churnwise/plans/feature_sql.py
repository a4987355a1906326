"""DuckDB SQL that states what the feature jobs return.

Each constant is one standalone query over the raw tables registered as views under
their own names. They are independent restatements used to test the Spark jobs, not
code the jobs run. The typing rules are repeated here as SQL expressions.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_DATE_RE = r"'\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?'"


def _d(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, {_DATE_RE}) THEN TRY_CAST({col} AS TIMESTAMP) END)"


def _f(col: str) -> str:
    return f"coalesce(lower(trim({col}, {_WS})) IN ('true', '1', 'yes'), false)"


TYPED_ACCOUNTS_SQL = f"""
SELECT account_id, account_name, industry, country, {_d('signup_date')} AS signup_date,
       referral_source, plan_tier, seats, {_f('is_trial')} AS is_trial, {_f('churn_flag')} AS churn_flag
FROM accounts
"""

TYPED_SUBSCRIPTIONS_SQL = f"""
SELECT subscription_id, account_id, {_d('start_date')} AS start_date, {_d('end_date')} AS end_date,
       plan_tier, seats, mrr_amount, arr_amount, {_f('is_trial')} AS is_trial,
       {_f('upgrade_flag')} AS upgrade_flag, {_f('downgrade_flag')} AS downgrade_flag,
       {_f('churn_flag')} AS churn_flag, billing_frequency, {_f('auto_renew_flag')} AS auto_renew_flag
FROM subscriptions
"""

TYPED_FEATURE_USAGE_SQL = f"""
SELECT usage_id, subscription_id, {_d('usage_date')} AS usage_date, feature_name, usage_count,
       usage_duration_secs, error_count, {_f('is_beta_feature')} AS is_beta_feature
FROM feature_usage
"""

TYPED_SUPPORT_TICKETS_SQL = f"""
SELECT ticket_id, account_id, {_d('submitted_at')} AS submitted_at, {_d('closed_at')} AS closed_at,
       resolution_time_hours, priority, first_response_time_minutes, satisfaction_score,
       {_f('escalation_flag')} AS escalation_flag
FROM support_tickets
"""

TYPED_CHURN_EVENTS_SQL = f"""
SELECT churn_event_id, account_id, {_d('churn_date')} AS churn_date, reason_code, refund_amount_usd,
       preceding_upgrade_flag, preceding_downgrade_flag, is_reactivation, feedback_text
FROM churn_events
"""

# Common table expressions shared by the point-in-time queries below.
_PRELUDE = f"""
WITH
ta AS ({TYPED_ACCOUNTS_SQL}),
ts AS ({TYPED_SUBSCRIPTIONS_SQL}),
tu AS ({TYPED_FEATURE_USAGE_SQL}),
tt AS ({TYPED_SUPPORT_TICKETS_SQL}),
tc AS ({TYPED_CHURN_EVENTS_SQL}),
latest AS (
  SELECT max(d) AS d FROM (
    SELECT signup_date AS d FROM ta UNION ALL SELECT start_date FROM ts UNION ALL
    SELECT end_date FROM ts UNION ALL SELECT usage_date FROM tu UNION ALL
    SELECT submitted_at FROM tt UNION ALL SELECT closed_at FROM tt UNION ALL
    SELECT churn_date FROM tc)
),
obs AS (SELECT CAST(CAST(d AS DATE) AS TIMESTAMP) AS observation_end FROM latest),
first_churn AS (
  SELECT account_id, min(churn_date) AS churn_date FROM (
    SELECT account_id, churn_date FROM tc WHERE account_id IS NOT NULL AND churn_date IS NOT NULL
    UNION ALL
    SELECT account_id, end_date FROM ts WHERE account_id IS NOT NULL AND churn_flag AND end_date IS NOT NULL)
  GROUP BY account_id
),
snap0 AS (
  SELECT a.account_id, a.signup_date,
         CASE WHEN a.churn_flag AND f.churn_date IS NOT NULL THEN f.churn_date - INTERVAL 1 DAY
              ELSE (SELECT observation_end FROM obs) END AS snapshot_date
  FROM ta a LEFT JOIN first_churn f ON a.account_id = f.account_id
),
snapshots AS (
  SELECT account_id, snapshot_date, snapshot_date + INTERVAL 1 DAY AS cutoff,
         CAST(CASE WHEN (epoch_us(snapshot_date) - epoch_us(signup_date)) // 86400000000 < 0 THEN 0
                   ELSE (epoch_us(snapshot_date) - epoch_us(signup_date)) // 86400000000 END AS BIGINT)
           AS account_age_days
  FROM snap0
),
vis_subs AS (
  SELECT s.*, n.snapshot_date FROM ts s JOIN snapshots n ON s.account_id = n.account_id
  WHERE s.start_date IS NOT NULL AND s.start_date < n.cutoff
),
vis_usage AS (
  SELECT u.usage_id, u.subscription_id, v.account_id, u.usage_date, u.feature_name, u.usage_count,
         u.usage_duration_secs, u.error_count, u.is_beta_feature
  FROM tu u JOIN vis_subs v ON u.subscription_id = v.subscription_id
  WHERE u.usage_date IS NOT NULL AND u.usage_date < v.snapshot_date + INTERVAL 1 DAY
),
vis_tickets AS (
  SELECT * FROM (
    SELECT t.ticket_id, t.account_id, t.submitted_at, t.closed_at, t.priority, t.resolution_time_hours,
           t.first_response_time_minutes, t.satisfaction_score, t.escalation_flag,
           coalesce(t.submitted_at < n.cutoff, false) AS is_submitted,
           coalesce(t.closed_at < n.cutoff, false) AS is_closed
    FROM tt t JOIN snapshots n ON t.account_id = n.account_id)
  WHERE is_submitted OR is_closed
),
sub_feats AS (
  SELECT account_id, avg(mrr_amount) AS avg_mrr, max(mrr_amount) AS max_mrr, avg(arr_amount) AS avg_arr,
         max(arr_amount) AS max_arr, coalesce(sum(arr_amount), 0.0) AS total_arr,
         avg(seats) AS avg_seats, max(seats) AS max_seats,
         count(subscription_id) AS subscription_count, bool_or(upgrade_flag) AS has_upgrade,
         bool_or(downgrade_flag) AS has_downgrade,
         avg(CASE WHEN auto_renew_flag THEN 1.0 ELSE 0.0 END) AS auto_renew_rate,
         avg(CASE WHEN is_trial THEN 1.0 ELSE 0.0 END) AS trial_rate,
         avg(CASE WHEN billing_frequency = 'monthly' THEN 1.0 ELSE 0.0 END) AS monthly_billing_rate,
         avg(CASE WHEN billing_frequency = 'annual' THEN 1.0 ELSE 0.0 END) AS annual_billing_rate
  FROM vis_subs GROUP BY account_id
),
usage_feats AS (
  SELECT account_id, CAST(coalesce(sum(usage_count), 0) AS BIGINT) AS total_usage_count,
         avg(usage_count) AS avg_usage_count,
         CAST(coalesce(sum(usage_duration_secs), 0) AS BIGINT) AS total_usage_duration_secs,
         avg(usage_duration_secs) AS avg_usage_duration_secs,
         count(DISTINCT feature_name) AS unique_features_used,
         CAST(coalesce(sum(error_count), 0) AS BIGINT) AS total_error_count,
         avg(error_count) AS avg_error_count,
         avg(CASE WHEN is_beta_feature THEN 1.0 ELSE 0.0 END) AS beta_feature_rate,
         count(usage_id) AS usage_event_count, count(usage_id) > 0 AS has_usage
  FROM vis_usage GROUP BY account_id
),
submitted AS (
  SELECT account_id, count(ticket_id) AS ticket_count,
         avg(CASE WHEN priority = 'urgent' THEN 1.0 ELSE 0.0 END) AS urgent_ticket_rate,
         avg(CASE WHEN priority = 'high' THEN 1.0 ELSE 0.0 END) AS high_priority_ticket_rate,
         avg(CASE WHEN priority = 'medium' THEN 1.0 ELSE 0.0 END) AS medium_priority_ticket_rate,
         avg(CASE WHEN priority = 'low' THEN 1.0 ELSE 0.0 END) AS low_priority_ticket_rate
  FROM vis_tickets WHERE is_submitted GROUP BY account_id
),
resolved AS (
  SELECT account_id, avg(resolution_time_hours) AS avg_resolution_hours,
         max(resolution_time_hours) AS max_resolution_hours,
         avg(first_response_time_minutes) AS avg_first_response_minutes,
         avg(satisfaction_score) AS avg_satisfaction_score,
         min(satisfaction_score) AS min_satisfaction_score,
         avg(CASE WHEN escalation_flag THEN 1.0 ELSE 0.0 END) AS escalation_rate,
         bool_or(escalation_flag) AS has_escalation
  FROM vis_tickets WHERE is_closed GROUP BY account_id
),
support_feats AS (
  SELECT coalesce(s.account_id, r.account_id) AS account_id, s.ticket_count, s.urgent_ticket_rate,
         s.high_priority_ticket_rate, s.medium_priority_ticket_rate, s.low_priority_ticket_rate,
         r.avg_resolution_hours, r.max_resolution_hours, r.avg_first_response_minutes,
         r.avg_satisfaction_score, r.min_satisfaction_score, r.escalation_rate, r.has_escalation
  FROM submitted s FULL OUTER JOIN resolved r ON s.account_id = r.account_id
),
filled AS (
  SELECT a.account_id, a.account_name, a.industry, a.country, a.referral_source, a.plan_tier, a.seats,
         a.is_trial, a.churn_flag, n.account_age_days,
         sf.avg_mrr, sf.max_mrr, sf.avg_arr, sf.max_arr, sf.total_arr, sf.avg_seats, sf.max_seats,
         coalesce(sf.subscription_count, 0) AS subscription_count,
         coalesce(sf.has_upgrade, false) AS has_upgrade, coalesce(sf.has_downgrade, false) AS has_downgrade,
         coalesce(sf.auto_renew_rate, 0.0) AS auto_renew_rate, coalesce(sf.trial_rate, 0.0) AS trial_rate,
         coalesce(sf.monthly_billing_rate, 0.0) AS monthly_billing_rate,
         coalesce(sf.annual_billing_rate, 0.0) AS annual_billing_rate,
         coalesce(uf.total_usage_count, 0) AS total_usage_count, uf.avg_usage_count,
         coalesce(uf.total_usage_duration_secs, 0) AS total_usage_duration_secs, uf.avg_usage_duration_secs,
         coalesce(uf.unique_features_used, 0) AS unique_features_used,
         coalesce(uf.total_error_count, 0) AS total_error_count, uf.avg_error_count,
         coalesce(uf.beta_feature_rate, 0.0) AS beta_feature_rate,
         coalesce(uf.usage_event_count, 0) AS usage_event_count, coalesce(uf.has_usage, false) AS has_usage,
         coalesce(su.ticket_count, 0) AS ticket_count,
         coalesce(su.urgent_ticket_rate, 0.0) AS urgent_ticket_rate,
         coalesce(su.high_priority_ticket_rate, 0.0) AS high_priority_ticket_rate,
         coalesce(su.medium_priority_ticket_rate, 0.0) AS medium_priority_ticket_rate,
         coalesce(su.low_priority_ticket_rate, 0.0) AS low_priority_ticket_rate,
         su.avg_resolution_hours, su.max_resolution_hours, su.avg_first_response_minutes,
         su.avg_satisfaction_score, su.min_satisfaction_score,
         coalesce(su.escalation_rate, 0.0) AS escalation_rate,
         coalesce(su.has_escalation, false) AS has_escalation
  FROM ta a
  LEFT JOIN snapshots n ON a.account_id = n.account_id
  LEFT JOIN sub_feats sf ON a.account_id = sf.account_id
  LEFT JOIN usage_feats uf ON a.account_id = uf.account_id
  LEFT JOIN support_feats su ON a.account_id = su.account_id
),
account_features AS (
  SELECT *,
    ticket_count / (CASE WHEN account_age_days / 30.0 < 1 THEN 1.0 ELSE account_age_days / 30.0 END) AS tickets_per_month,
    total_usage_count / (CASE WHEN account_age_days < 1 THEN 1 ELSE account_age_days END) AS usage_per_day,
    total_error_count / (CASE WHEN total_usage_count < 1 THEN 1 ELSE total_usage_count END) AS error_rate,
    total_usage_count / (CASE WHEN account_age_days < 1 THEN 1 ELSE account_age_days END)
      * unique_features_used AS account_activity_score,
    total_error_count / (CASE WHEN account_age_days < 1 THEN 1 ELSE account_age_days END) AS errors_per_day,
    ticket_count / (CASE WHEN total_usage_count < 1 THEN 1 ELSE total_usage_count END) AS tickets_per_usage,
    ticket_count / (CASE WHEN unique_features_used < 1 THEN 1 ELSE unique_features_used END) AS tickets_per_feature,
    total_usage_duration_secs / (CASE WHEN account_age_days / 30.0 < 1 THEN 1.0 ELSE account_age_days / 30.0 END)
      AS duration_per_month,
    total_arr / (CASE WHEN subscription_count < 1 THEN 1 ELSE subscription_count END) AS arr_per_subscription
  FROM filled
)
"""

OBSERVATION_END_SQL = _PRELUDE + "SELECT observation_end FROM obs"
FIRST_CHURN_DATE_SQL = _PRELUDE + "SELECT account_id, churn_date FROM first_churn"
SNAPSHOT_DATES_SQL = _PRELUDE + "SELECT account_id, snapshot_date, account_age_days FROM snapshots"
SUBSCRIPTIONS_AT_SNAPSHOT_SQL = _PRELUDE + "SELECT * FROM vis_subs"
TICKETS_AT_SNAPSHOT_SQL = _PRELUDE + "SELECT * FROM vis_tickets"
USAGE_AT_SNAPSHOT_SQL = _PRELUDE + "SELECT * FROM vis_usage"
SUBSCRIPTION_FEATURES_SQL = _PRELUDE + "SELECT * FROM sub_feats"
USAGE_FEATURES_SQL = _PRELUDE + "SELECT * FROM usage_feats"
TICKET_SUBMISSION_FEATURES_SQL = _PRELUDE + "SELECT * FROM submitted"
TICKET_RESOLUTION_FEATURES_SQL = _PRELUDE + "SELECT * FROM resolved"
SUPPORT_FEATURES_SQL = _PRELUDE + "SELECT * FROM support_feats"
ACCOUNT_FEATURES_SQL = _PRELUDE + "SELECT * FROM account_features"

EXCLUDED_ACTIVITY_AUDIT_SQL = _PRELUDE + """
, late_subs AS (
  SELECT s.account_id, count(*) AS n FROM ts s JOIN snapshots n ON s.account_id = n.account_id
  WHERE s.start_date >= n.cutoff GROUP BY s.account_id
), late_usage AS (
  SELECT s.account_id, count(*) AS n FROM tu u JOIN ts s ON u.subscription_id = s.subscription_id
  JOIN snapshots n ON s.account_id = n.account_id
  WHERE u.usage_date >= n.cutoff GROUP BY s.account_id
), late_tickets AS (
  SELECT t.account_id, count(*) AS n FROM tt t JOIN snapshots n ON t.account_id = n.account_id
  WHERE t.submitted_at >= n.cutoff GROUP BY t.account_id
)
SELECT a.account_id, coalesce(ls.n, 0) AS late_subscriptions, coalesce(lu.n, 0) AS late_usage_events,
       coalesce(lt.n, 0) AS late_tickets
FROM ta a LEFT JOIN late_subs ls ON a.account_id = ls.account_id
LEFT JOIN late_usage lu ON a.account_id = lu.account_id
LEFT JOIN late_tickets lt ON a.account_id = lt.account_id
"""

# Account features with the stand-in churn score used to exercise the metric jobs.
SCORED_SQL = _PRELUDE + """
, scored AS (
  SELECT account_id, plan_tier, CASE WHEN churn_flag THEN 1 ELSE 0 END AS label,
         CAST(20 AS DOUBLE) / (20 + usage_event_count) AS score
  FROM account_features
)
"""
FEATURES_PRELUDE_SQL = _PRELUDE
