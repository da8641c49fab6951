"""DuckDB SQL reference queries for model training and evaluation data."""

from ridgemill.plans.scores_sql import LABELLED_CTE
from ridgemill.plans.templates_sql import CLASSES_CTE, map_values

_HAS_FLOW = f"{map_values('dm', -1, 15)} IS NOT NULL"


def _is_held_out(key: str) -> str:
    return f"md5({key})[1] IN ('0', '1', '2', '3')"


TEMPLATES_WITH_FLOW = f"SELECT template_id FROM templates WHERE {_HAS_FLOW}"

KNOWN_CLASSES = f"""WITH {CLASSES_CTE}
SELECT template_id, nullif(pattern_class, 'unknown') AS known_class,
       {_is_held_out("image_id")} AS held_out
FROM templates JOIN classes USING (template_id) WHERE {_HAS_FLOW}
"""

TRAINING_PAIRS_BY_SCORE = f"""WITH {LABELLED_CTE}
SELECT score, count(*) FILTER (NOT {_is_held_out("probe_id")}) AS training_pairs,
       count(*) FILTER (genuine AND NOT {_is_held_out("probe_id")}) AS training_genuine
FROM labelled GROUP BY score
"""

HELD_OUT_PAIRS = f"""WITH {LABELLED_CTE}
SELECT score, genuine FROM labelled WHERE {_is_held_out("probe_id")}
"""

LABELLED_CLAIMS = f"""
WITH prints AS (FROM templates LEFT JOIN finger_labels USING (image_id))
SELECT DISTINCT probe_template_id, claimed_template_id, p.finger_id = c.finger_id AS genuine,
       {_is_held_out("claimed_template_id")} AS held_out
FROM verify_requests
JOIN prints p ON p.template_id = probe_template_id
JOIN prints c ON c.template_id = claimed_template_id
"""

MEAN_GENUINE_SCORES = f"""WITH {LABELLED_CTE}
SELECT template_id, avg(score) AS mean_genuine_score, {_is_held_out("image_id")} AS held_out
FROM templates LEFT JOIN labelled ON probe_id = image_id AND genuine GROUP BY ALL
"""
