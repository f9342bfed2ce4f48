"""Shared DuckDB SQL fragments for the reference queries, written for readability over performance."""

from collections.abc import Iterable, Mapping

from riskloom.schemas import APPLICATION_SCHEMA, PRIMARY_KEYS

RATIO_COLUMNS = {
    "credit_income_ratio": "double",
    "annuity_income_ratio": "double",
    "annuity_credit_ratio": "double",
}

RATIO_EXPRESSIONS = """
    amt_credit / nullif(amt_income_total, 0) AS credit_income_ratio,
    amt_annuity / nullif(amt_income_total, 0) AS annuity_income_ratio,
    amt_annuity / nullif(amt_credit, 0) AS annuity_credit_ratio"""

SERVED_RELEASE_DT = "(SELECT max(release_dt) FROM model_features)"


def latest_records_sql(feed: str, predicate: str = "true") -> str:
    """Return SQL that deduplicates a feed, keeping the latest record per primary key."""
    return f"""(SELECT * EXCLUDE (row_no) FROM {feed} WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY {PRIMARY_KEYS[feed]} ORDER BY dt DESC, row_no DESC) = 1)"""


def repair_applications_sql(applications: str) -> str:
    """Return SQL that nulls the unemployed sentinel in ``days_employed`` and makes day counts non-negative."""
    return f"""(SELECT * REPLACE (
        abs(days_birth) AS days_birth, abs(nullif(days_employed, 365243)) AS days_employed,
        abs(days_registration) AS days_registration, abs(days_id_publish) AS days_id_publish) FROM {applications})"""


def clip_negative_debt_sql(bureau_credits: str) -> str:
    """Return SQL that clips negative bureau credit debt to zero."""
    debt_expr = "CASE WHEN amt_credit_sum_debt < 0 THEN 0 ELSE amt_credit_sum_debt END"
    return (
        f"(SELECT * REPLACE ({debt_expr} AS amt_credit_sum_debt) FROM {bureau_credits})"
    )


def unpivot_sql(
    source: str, columns: Iterable[str], sql_type: str, id_columns: str = ""
) -> str:
    """Return SQL that unpivots ``columns`` into ``feature`` and ``value``, preserving ``id_columns`` and nulls."""
    columns = list(columns)
    values = ", ".join(f"{name}::{sql_type}" for name in columns)
    return f"(SELECT {id_columns and id_columns + ','} unnest({columns}) AS feature, unnest([{values}]) AS value FROM {source})"


def get_columns_of_type(schema: Mapping[str, str], *sql_types: str) -> list[str]:
    """Return the names of the columns whose type is in ``sql_types``."""
    return [name for name, sql_type in schema.items() if sql_type in sql_types]


def pack_columns_sql(source: str, named_columns: Iterable[str]) -> str:
    """Return SQL that selects ``named_columns`` and packs the other application columns into one list per type."""
    named_columns = list(named_columns)
    remaining_schema = {
        name: sql_type
        for name, sql_type in APPLICATION_SCHEMA.items()
        if name not in named_columns
    }
    sql_types = [
        sql_type
        for sql_type in ("bigint", "double", "string")
        if sql_type in remaining_schema.values()
    ]
    list_exprs = (
        f"[{', '.join(get_columns_of_type(remaining_schema, sql_type))}] AS other_{sql_type}s"
        for sql_type in sql_types
    )
    return f"SELECT {', '.join([*named_columns, *list_exprs])} FROM {source}"


def union_all_sql(statements: Iterable[str]) -> str:
    """Combine the statements with UNION ALL."""
    return " UNION ALL ".join(f"({statement})" for statement in statements)


CLEANED_FEEDS = {
    "applications": repair_applications_sql(latest_records_sql("applications")),
    "bureau_credits": clip_negative_debt_sql(latest_records_sql("bureau_credits")),
    "previous_applications": latest_records_sql("previous_applications"),
}
LABELLED = f"(SELECT * FROM {CLEANED_FEEDS['applications']} WHERE target IN (0, 1))"


def model_inputs_sql(
    source: str, schema: Mapping[str, str], release_dt: str = SERVED_RELEASE_DT
) -> str:
    """Return SQL that imputes and encodes repaired applications into one model input per ``id`` and feature."""
    numeric_columns = get_columns_of_type(
        {**schema, **RATIO_COLUMNS}, "bigint", "double"
    )
    return f"""(
        WITH given AS MATERIALIZED (SELECT *, {RATIO_EXPRESSIONS} FROM {source}),
        numbers AS (SELECT * FROM {unpivot_sql("given", numeric_columns, "DOUBLE", "id")} WHERE isfinite(value)),
        texts AS (SELECT * FROM {unpivot_sql("given", get_columns_of_type(schema, "string"), "VARCHAR", "id")})
        SELECT id, feature, feature_no,
            CASE WHEN is_text THEN coalesce(list_position(categories, coalesce(texts.value, fill_text)), 0) - 1
                ELSE coalesce(numbers.value, fill_number) END::DOUBLE AS input_value,
            CASE WHEN is_text THEN texts.value IS NULL ELSE numbers.value IS NULL END AS was_filled,
            CASE WHEN is_text THEN coalesce(list_position(categories, fill_text), 0) - 1
                ELSE fill_number END::DOUBLE AS neutral
        FROM (SELECT id, model_features.* FROM given, model_features WHERE release_dt = {release_dt})
        LEFT JOIN numbers USING (id, feature) LEFT JOIN texts USING (id, feature))"""


def scores(inputs: str, release_dt: str = SERVED_RELEASE_DT) -> str:
    """Return SQL that traverses every tree to compute the margin and probability per ``id`` of ``model_inputs_sql``."""
    return f"""(
        WITH RECURSIVE inputs AS MATERIALIZED {inputs},
        nodes AS MATERIALIZED (SELECT * FROM model_nodes WHERE release_dt = {release_dt}),
        walk AS (
            SELECT id, tree_no, node_no FROM (SELECT DISTINCT id FROM inputs), nodes WHERE node_no = 1
            UNION ALL
            SELECT id, tree_no, 2 * node_no + (input_value > cut)::INT
            FROM walk JOIN nodes USING (tree_no, node_no) JOIN inputs USING (id, feature) WHERE NOT is_leaf)
        SELECT id, sum(leaf_value) AS margin, 1 / (1 + exp(-sum(leaf_value))) AS probability
        FROM walk JOIN nodes USING (tree_no, node_no) WHERE is_leaf GROUP BY id)"""


def shapley_values(inputs: str) -> str:
    """Return SQL for the Shapley value per ``id`` and feature of ``model_inputs_sql``.

    Enumerates all coalitions for each leaf, assigning a ``bit`` to each feature on the leaf's path.
    ``pattern`` is a bitmask of the features whose split conditions a row satisfies, and ``coalition``
    is a bitmask of the features treated as known.
    """
    return f"""(
        WITH inputs AS MATERIALIZED {inputs},
        nodes AS MATERIALIZED (SELECT * FROM model_nodes WHERE release_dt = {SERVED_RELEASE_DT}),
        steps AS MATERIALIZED (
            SELECT leaf.tree_no, leaf.node_no, leaf.leaf_value, parent.feature,
                product(child.cover / parent.cover) AS share,
                coalesce(max(parent.cut) FILTER (child.node_no % 2 = 1), '-inf'::DOUBLE) AS above,
                coalesce(min(parent.cut) FILTER (child.node_no % 2 = 0), 'inf'::DOUBLE) AS at_most,
                1 << (row_number() OVER (PARTITION BY leaf.tree_no, leaf.node_no ORDER BY parent.feature) - 1) AS bit,
                (count(*) OVER (PARTITION BY leaf.tree_no, leaf.node_no))::INT AS width
            FROM nodes leaf, range(31) AS up(levels), nodes child, nodes parent
            WHERE leaf.is_leaf AND child.tree_no = leaf.tree_no AND child.node_no = leaf.node_no >> levels
                AND parent.tree_no = leaf.tree_no AND parent.node_no = child.node_no // 2
            GROUP BY 1, 2, 3, 4),
        worths AS MATERIALIZED (
            SELECT tree_no, node_no, pattern, coalition, any_value(leaf_value)
                * product(CASE WHEN coalition & bit = 0 THEN share ELSE (pattern & bit > 0)::DOUBLE END) AS worth
            FROM (SELECT *, unnest(range(1 << width)) AS coalition
                  FROM (SELECT *, unnest(range(1 << width)) AS pattern FROM steps))
            GROUP BY ALL),
        by_pattern AS MATERIALIZED (
            SELECT steps.tree_no, steps.node_no, lacking.pattern, feature,
                sum((joined.worth - lacking.worth) * factorial(bit_count(lacking.coalition))
                    * factorial(greatest(width - 1 - bit_count(lacking.coalition), 0)) / factorial(width)) AS part
            FROM steps JOIN worths lacking USING (tree_no, node_no) JOIN worths joined USING (tree_no, node_no, pattern)
            WHERE lacking.coalition & bit = 0 AND joined.coalition = lacking.coalition | bit
            GROUP BY ALL),
        patterns AS MATERIALIZED (
            SELECT id, tree_no, node_no,
                sum(CASE WHEN input_value > above AND input_value <= at_most THEN bit ELSE 0 END)::BIGINT AS pattern
            FROM inputs JOIN steps USING (feature) GROUP BY ALL),
        sums AS (
            SELECT id, feature, sum(part) AS total
            FROM patterns JOIN by_pattern USING (tree_no, node_no, pattern) GROUP BY ALL)
        SELECT id, feature, input_value, coalesce(total, 0) AS contribution
        FROM inputs LEFT JOIN sums USING (id, feature))"""


def factors(contributions: str) -> str:
    """Return SQL that adds each contribution's ``factor_rank`` (by magnitude per ``id``) and ``effect`` direction."""
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY id ORDER BY abs(contribution) DESC, feature))::INT AS factor_rank,
            CASE WHEN contribution > 0 THEN 'aumenta' ELSE 'reduz' END AS effect
        FROM {contributions})"""


# SQL expression for a feature's display name, evaluated on a model_features row.
DISPLAY_NAME = """
    CASE WHEN caption != '' THEN caption
        WHEN regexp_matches(feature, '^(bureau|prev)_')
            THEN 'Histórico de crédito (' || array_to_string(split(feature, '_')[2:], ' ') || ')'
        ELSE array_to_string([upper(word[1]) || word[2:] FOR word IN split(feature, '_')], ' ') END"""


def decision_sql(probability: str = "probability", threshold: str = "0.5") -> str:
    """Return a SQL expression that maps a probability of default to a credit decision."""
    return f"CASE WHEN {probability} >= {threshold} THEN 'NEGAR/REVISAR' ELSE 'APROVAR' END"


def auc_ks_sql(scored: str, group_by: str, score: str = "probability") -> str:
    """Return SQL for each group's rank-sum AUC, KS statistic and highest score at which KS is reached."""
    return f"""(
        SELECT {group_by}, count(*) AS n_rows, any_value(bad)::BIGINT AS n_defaults,
            (sum(target * mid_rank) - any_value(bad * (bad + 1) / 2)) / any_value(nullif(bad * good, 0)) AS auc,
            max(gap) / any_value(nullif(bad * good, 0)) AS ks,
            first(score ORDER BY gap DESC, score DESC) FILTER (bad * good > 0) AS ks_threshold
        FROM (
            SELECT {group_by}, target, {score} AS score,
                rank() OVER (PARTITION BY {group_by} ORDER BY {score})
                    + (count(*) OVER (PARTITION BY {group_by}, {score}) - 1) / 2 AS mid_rank,
                sum(target) OVER (PARTITION BY {group_by}) AS bad,
                sum(1 - target) OVER (PARTITION BY {group_by}) AS good,
                sum(target) OVER from_top * good - sum(1 - target) OVER from_top * bad AS gap
            FROM {scored} WINDOW from_top AS (PARTITION BY {group_by} ORDER BY {score} DESC))
        GROUP BY {group_by})"""


LABELLED_BY_ID = f"(SELECT sk_id_curr AS id, * FROM {LABELLED})"


def labelled_scores_sql(release_dt: str = SERVED_RELEASE_DT) -> str:
    """Return SQL for the client ID, target and probability of each labelled application, scored with a release."""
    scored = scores(
        model_inputs_sql(LABELLED_BY_ID, APPLICATION_SCHEMA, release_dt), release_dt
    )
    return f"""(SELECT {release_dt} AS release_dt, sk_id_curr, target, probability
        FROM {scored} JOIN {LABELLED_BY_ID} USING (id))"""
