"""DuckDB SQL equivalent of the ``draw_match_report`` job."""

from ridgemill.plans.groups_sql import SAMPLED_CTE
from ridgemill.plans.matching_sql import PAIR_ID_COLUMNS, all_pairs_cte

DRAW_MATCH_REPORT = f"""WITH {SAMPLED_CTE}, {all_pairs_cte(members="drawn")}
SELECT (row_number() OVER (ORDER BY score DESC, p, g))::INT AS place, {PAIR_ID_COLUMNS}, probe_id, gallery_id,
       score
FROM scored WHERE probe_id <> gallery_id QUALIFY place <= 10
"""
