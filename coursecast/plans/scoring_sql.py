"""DuckDB reference queries for ``scoring``. Each network layer is evaluated by joining input rows to its units."""

from coursecast.plans.shared_sql import (
    AUC_FROM_RANKS,
    BINARY_METRICS,
    CONFUSION_COUNTS,
    ERROR_METRICS,
    FINITE,
    LABEL,
    SNAPSHOTS,
    format_each,
    unpivot,
    mid_rank,
)
from coursecast.schema import CATEGORIES, FIVE_TARGETS, MEASURES, OUTCOMES

_DEPTHS = {"four_outcomes": 4, "completion": 4, "two_logit": 3, "five_outcomes": 4}
_PER_UNIT = ("bias", "gamma", "beta", "moving_mean", "moving_var")

_LAYER_UNITS = f"""
SELECT model_name, layer, is_last, generate_subscripts(held.bias, 1) AS unit, unnest(held.weights) AS weights,
    {format_each("unnest(held.{0}) AS {0}", _PER_UNIT)}
FROM (SELECT *, layer = depth AS is_last FROM (
    SELECT model_name, len(layers) AS depth, generate_subscripts(layers, 1) AS layer, unnest(layers) AS held
    FROM saved_models))"""


def model_outputs(model_name: str, table: str, key: str) -> str:
    """Build the forward-pass query for a saved model.

    The query returns the key, ``target``, last-layer value ``raw`` and ``predicted`` per input row and model output.
    """
    layer_ctes = "".join(f""", after_{layer} AS (
            SELECT {key}, {layer + 1} AS layer, list(CASE WHEN is_last THEN h WHEN gamma IS NULL THEN greatest(h, 0)
                ELSE gamma * (greatest(h, 0) - moving_mean) / sqrt(moving_var + 0.001) + beta END ORDER BY unit) AS x
            FROM (SELECT *, list_dot_product(weights, x) + bias AS h FROM after_{layer - 1} JOIN units USING (layer))
            GROUP BY {key})""" for layer in range(1, _DEPTHS[model_name] + 1))
    return f"""
    WITH model AS (FROM saved_models WHERE model_name = '{model_name}'),
    units AS (FROM ({_LAYER_UNITS}) WHERE model_name = '{model_name}'),
    coding AS (SELECT generate_subscripts(inputs, 1) AS slot, unnest(inputs, max_depth := 2) FROM model),
    scaling AS (SELECT generate_subscripts(outputs, 1) AS unit, unnest(outputs, max_depth := 2) FROM model),
    coded AS (
        SELECT {key}, slot, (coalesce(value, fill) - mean) / scale AS value
        FROM ({unpivot(table, key, MEASURES + OUTCOMES, FINITE)}) JOIN coding ON column_name = name
        UNION ALL
        SELECT {key}, slot, (if(value IS NULL, fill, coalesce(list_position(vocabulary, value), 0) - 1) - mean) / scale
        FROM ({unpivot(table, key, CATEGORIES)}) JOIN coding ON column_name = name),
    after_0 AS (SELECT {key}, 1 AS layer, list(value ORDER BY slot) AS x FROM coded GROUP BY {key})
    {layer_ctes}
    SELECT {key}, name AS target, raw, raw * scale + mean AS predicted
    FROM (SELECT {key}, generate_subscripts(x, 1) AS unit, unnest(x) AS raw FROM after_{_DEPTHS[model_name]})
    JOIN scaling USING (unit)"""


def completion_probabilities(table: str, key: str) -> str:
    return f"SELECT {key}, 1 / (1 + exp(-predicted)) AS probability FROM ({model_outputs('completion', table, key)})"


PREDICTED_COLUMN = "any_value(predicted) FILTER (target = '{0}') AS predicted_{0}"
_ACTUAL = f"""SELECT row_id, column_name AS target, value AS actual
    FROM ({unpivot("enrollments", "row_id", FIVE_TARGETS, FINITE)})"""

SCORED_SNAPSHOTS = f"""
SELECT update_id, student_id, course_id, probability, (probability > 0.5)::INT AS predicted_completed,
    {format_each(PREDICTED_COLUMN, OUTCOMES)}
FROM {SNAPSHOTS} JOIN ({completion_probabilities(SNAPSHOTS, "update_id")}) USING (update_id)
JOIN ({model_outputs("four_outcomes", SNAPSHOTS, "update_id")}) USING (update_id) GROUP BY ALL
"""

FIVE_PREDICTIONS = f"""
SELECT row_id, target, raw AS scaled_prediction, predicted
FROM ({model_outputs("five_outcomes", "enrollments", "row_id")})
"""

LOGITS_AND_CLASS = f"""
SELECT row_id, {format_each("any_value(predicted) FILTER (target = '{0}') AS {0}", ["logit_0", "logit_1"])},
    (logit_1 > logit_0)::INT AS predicted
FROM ({model_outputs("two_logit", "enrollments", "row_id")}) GROUP BY row_id
"""

REQUESTED_COMPARISONS = f"""
WITH asked AS (FROM enrollments WHERE student_id IN (SELECT student_id FROM review_requests))
SELECT row_id, target, student_id, course_id, actual, predicted
FROM asked JOIN ({model_outputs("five_outcomes", "asked", "row_id")}) USING (row_id)
JOIN ({_ACTUAL}) USING (row_id, target)
"""

SAVED_REGRESSOR_ERRORS = f"""
SELECT model_name, target, {ERROR_METRICS} FROM (
    SELECT 'four_outcomes' AS model_name, * FROM ({model_outputs("four_outcomes", "enrollments", "row_id")})
    UNION ALL SELECT 'five_outcomes', * FROM ({model_outputs("five_outcomes", "enrollments", "row_id")}))
JOIN ({_ACTUAL}) USING (row_id, target) WHERE actual IS NOT NULL GROUP BY model_name, target
"""

SAVED_CLASSIFIER_QUALITY = f"""
WITH labelled AS (SELECT *, {LABEL} AS label FROM enrollments WHERE label IS NOT NULL),
scored AS (
    SELECT label, (probability > 0.5)::INT AS predicted, {mid_rank("true")}
    FROM labelled JOIN ({completion_probabilities("labelled", "row_id")}) USING (row_id))
SELECT tn, fp, fn, tp, {BINARY_METRICS}, auc_roc FROM (SELECT {CONFUSION_COUNTS}, {AUC_FROM_RANKS} FROM scored)
"""

PARAMETERS = f"""
WITH units AS ({_LAYER_UNITS})
SELECT model_name, layer::INT AS layer, 'weights' AS param, (unit - 1)::INT AS i,
    (generate_subscripts(weights, 1) - 1)::INT AS j, unnest(weights) AS value FROM units
UNION ALL SELECT model_name, layer::INT, column_name, (unit - 1)::INT, 0, value
FROM ({unpivot("units", "model_name, layer, unit", _PER_UNIT)}) WHERE value IS NOT NULL
"""

TOP_INPUTS = f"""
WITH inputs AS (
    SELECT model_name, generate_subscripts(inputs, 1) - 1 AS j, unnest(inputs).name AS feature FROM saved_models),
weights AS (
    SELECT model_name, j, avg(abs(value)) AS importance FROM ({PARAMETERS})
    WHERE layer = 1 AND param = 'weights' GROUP BY ALL)
SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature))::INT
    AS importance_rank, feature, importance
FROM weights JOIN inputs USING (model_name, j) QUALIFY importance_rank <= 10
"""
