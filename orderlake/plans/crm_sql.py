"""Reference SQL (DuckDB dialect) stating what the CRM flattening jobs return."""

_KIND = "(SELECT * FROM crm_records WHERE kind = '{k}' QUALIFY row_number() OVER (PARTITION BY id) = 1)"

FLATTEN_ACTIVITY_PAGES = f"""
SELECT id, kind AS type, name, to_timestamp(start_time) AS start_time, to_timestamp(end_time) AS end_time,
  transcription, is_logged, is_cancelled, agenda,
  CASE WHEN len(links.comments) > 0 THEN array_to_string(links.comments, ', ') END AS comments,
  CASE WHEN len(links.accounts) > 0 THEN array_to_string(links.accounts, ', ') END AS accounts,
  CASE WHEN len(links.contacts) > 0 THEN array_to_string(links.contacts, ', ') END AS contacts
FROM {_KIND.format(k='activities')}
"""

RESOLVE_LINK_NAMES = f"""
WITH a AS {_KIND.format(k='activities')},
acc AS {_KIND.format(k='accounts')}, con AS {_KIND.format(k='contacts')},
la AS (SELECT a.id, u.x AS link_id FROM a, unnest(a.links.accounts) u(x)),
lc AS (SELECT a.id, u.x AS link_id FROM a, unnest(a.links.contacts) u(x)),
na AS (SELECT la.id, list(acc.name ORDER BY CAST(regexp_extract(la.link_id, '^([0-9]+)', 1) AS BIGINT),
                          la.link_id) AS l
       FROM la JOIN acc ON acc.id = la.link_id GROUP BY la.id),
nc AS (SELECT lc.id, list(con.name ORDER BY CAST(regexp_extract(lc.link_id, '^([0-9]+)', 1) AS BIGINT),
                          lc.link_id) AS l
       FROM lc JOIN con ON con.id = lc.link_id GROUP BY lc.id)
SELECT a.id,
  array_to_string(list_filter(na.l, lambda x, i: list_position(na.l, x) = i), ', ') AS account_names,
  array_to_string(list_filter(nc.l, lambda x, i: list_position(nc.l, x) = i), ', ') AS contact_names,
  CASE WHEN a.links IS NULL THEN 0 ELSE coalesce(len(a.links.comments), 0) END AS comment_count
FROM a LEFT JOIN na ON na.id = a.id LEFT JOIN nc ON nc.id = a.id
"""

FLATTEN_BY_LINKS = f"""
WITH a AS {_KIND.format(k='activities')},
acc AS {_KIND.format(k='accounts')}, con AS {_KIND.format(k='contacts')},
lc AS (SELECT a.id, u.x AS link_id, u.p AS pos FROM a,
       (SELECT unnest(a.links.contacts) AS x, unnest(generate_series(1, len(a.links.contacts))) AS p) u),
kc AS (SELECT lc.id, lc.pos, con.name, con.links.accounts AS accs FROM lc JOIN con ON con.id = lc.link_id),
cn AS (SELECT id, array_to_string(list(name ORDER BY pos), ', ') AS contact_names FROM kc GROUP BY id),
ai AS (SELECT a.id, u.x AS link_id FROM a, unnest(a.links.accounts) u(x)
       UNION ALL SELECT kc.id, u.x FROM kc, unnest(kc.accs) u(x)),
an AS (SELECT ai.id, array_to_string(list(DISTINCT acc.name ORDER BY acc.name), ', ') AS account_names
       FROM ai JOIN acc ON acc.id = ai.link_id GROUP BY ai.id)
SELECT a.id, coalesce(cn.contact_names, '') AS contact_names, coalesce(an.account_names, '') AS account_names
FROM a LEFT JOIN cn ON cn.id = a.id LEFT JOIN an ON an.id = a.id
"""

MATCH_COVERAGE = f"""
WITH f AS ({FLATTEN_BY_LINKS}),
g AS (SELECT count(*) AS total,
    count(*) FILTER (WHERE trim(contact_names) <> '') AS with_contacts,
    count(*) FILTER (WHERE trim(account_names) <> '') AS with_accounts,
    count(*) FILTER (WHERE trim(contact_names) <> '' AND trim(account_names) <> '') AS with_both FROM f)
SELECT total, with_contacts, with_accounts, with_both,
  round(with_contacts * 100.0 / nullif(total, 0), 1) AS pct_contacts,
  round(with_accounts * 100.0 / nullif(total, 0), 1) AS pct_accounts,
  round(with_both * 100.0 / nullif(total, 0), 1) AS pct_both
FROM g
"""

ACCOUNT_ACTIVITY = f"""
WITH a AS (SELECT * FROM {_KIND.format(k='activities')} WHERE is_cancelled IS NOT TRUE),
acc AS {_KIND.format(k='accounts')}, con AS {_KIND.format(k='contacts')},
t AS (SELECT a.id, a.start_time, u.x AS account_id FROM a, unnest(a.links.accounts) u(x)
      UNION
      SELECT lc.id, lc.start_time, u.x FROM (SELECT a.id, a.start_time, c.x FROM a, unnest(a.links.contacts) c(x)) lc
      JOIN con ON con.id = lc.x, unnest(con.links.accounts) u(x)),
n AS (SELECT account_id, count(*) AS n FROM t GROUP BY ALL),
newest AS (SELECT * FROM t WHERE start_time IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY start_time DESC, id) = 1)
SELECT acc.id AS account_id, acc.name AS account_name, coalesce(n.n, 0) AS activity_count, newest.id AS last_activity_id,
  to_timestamp(newest.start_time) AS last_start_time
FROM acc LEFT JOIN n ON n.account_id = acc.id LEFT JOIN newest ON newest.account_id = acc.id
"""
