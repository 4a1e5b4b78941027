"""Reports on courses and tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekmart.analytics import sharing, tasks
from weekmart.queries.common_sql import TAGGED_CTE, passback_sql
from weekmart.sources.dataset import read_table

# Extends TAGGED_CTE with ``tried``: attempts with a non-null learner and task.
_TRIED = f"""{TAGGED_CTE},
tried AS (
    SELECT *, coalesce(attempt_type = 'submit', false) AS submit,
           coalesce(attempt_type = 'submit' AND is_correct, false) AS solves
    FROM tagged WHERE task IS NOT NULL AND lti_user_id IS NOT NULL)"""


def parse_passback_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each attempt's passback parameters into course, task and grade passback columns."""
    return tasks.parse_passback_params(read_table(spark, data_dir, "raw_stats"))


PARSE_PASSBACK_PARAMS_SQL = f"""
WITH {TAGGED_CTE}
SELECT id, course, task, {passback_sql("lis_result_sourcedid")} AS sourced_id,
       {passback_sql("lis_outcome_service_url")} AS outcome_url,
       (course || task || sourced_id || outcome_url) IS NOT NULL AS is_complete
FROM tagged"""


def attempts_until_solved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the runs, submissions and time each learner needed to solve each task."""
    return tasks.attempts_until_solved(read_table(spark, data_dir, "raw_stats"))


ATTEMPTS_UNTIL_SOLVED_SQL = f"""
WITH {_TRIED}
SELECT lti_user_id, task, min(created_at) AS started_at, min(created_at) FILTER (solves) AS solved_at,
       count(*) FILTER (attempt_type = 'run') AS runs, count(*) FILTER (submit) AS submits
FROM (FROM tried WHERE created_at IS NOT NULL
      QUALIFY sum(solves::INT) OVER (PARTITION BY lti_user_id, task ORDER BY created_at, id) = solves::INT)
GROUP BY ALL"""


def task_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the learners who attempted each task, submitted it, solved it, and solved it on the first submission."""
    return tasks.task_funnel(read_table(spark, data_dir, "raw_stats"))


TASK_FUNNEL_SQL = f"""
WITH {_TRIED}
SELECT task, count(DISTINCT lti_user_id) AS learners, count(DISTINCT lti_user_id) FILTER (submit) AS submitters,
       count(DISTINCT lti_user_id) FILTER (solves) AS solvers,
       count(*) FILTER (solves AND try_no = 1) AS first_try_solvers,
       avg(solves::INT) FILTER (submit) AS correct_ratio
FROM (SELECT *, row_number() OVER (PARTITION BY lti_user_id, task, submit
                                   ORDER BY created_at NULLS LAST, id) AS try_no FROM tried)
GROUP BY task"""


def course_gradebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count solved tasks per learner and rank learners within each course."""
    return tasks.course_gradebook(read_table(spark, data_dir, "raw_stats"))


COURSE_GRADEBOOK_SQL = f"""
WITH {_TRIED}
SELECT *, rank() OVER (PARTITION BY course ORDER BY tasks_solved DESC) AS standing
FROM (SELECT course, lti_user_id, count(DISTINCT task) AS tasks_tried,
             count(DISTINCT task) FILTER (solves) AS tasks_solved, max(created_at) AS last_attempt_at
      FROM tried WHERE course IS NOT NULL GROUP BY ALL)"""


def task_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count learner transitions from each task to the next."""
    return tasks.task_transitions(read_table(spark, data_dir, "raw_stats"))


TASK_TRANSITIONS_SQL = f"""
WITH {_TRIED}
SELECT from_task, task AS to_task, count(*) AS moves, count(DISTINCT lti_user_id) AS learners,
       count(*) / sum(count(*)) OVER (PARTITION BY from_task) AS share
FROM (SELECT *, lag(task) OVER (PARTITION BY lti_user_id ORDER BY created_at, id) AS from_task
      FROM tried WHERE created_at IS NOT NULL)
WHERE from_task != task GROUP BY 1, 2"""


def task_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tasks by their centrality in the task transition graph."""
    return tasks.task_flow_rank(read_table(spark, data_dir, "raw_stats"))


def answer_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of learners who repeatedly solve the same tasks within a minute of each other."""
    return sharing.answer_sharing_groups(read_table(spark, data_dir, "raw_stats"))


ANSWER_SHARING_GROUPS_SQL = f"""
WITH RECURSIVE {_TRIED},
solved AS (
    SELECT lti_user_id, task, epoch_us(min(created_at)) AS micros FROM tried WHERE solves GROUP BY 1, 2),
pairs AS (
    SELECT a.lti_user_id, b.lti_user_id AS partner FROM solved a JOIN solved b USING (task)
    WHERE a.lti_user_id != b.lti_user_id AND abs(a.micros - b.micros) <= 60000000
    GROUP BY ALL HAVING count(*) >= 3),
reach AS (
    SELECT lti_user_id, lti_user_id AS member FROM pairs
    UNION SELECT r.lti_user_id, p.partner FROM reach r JOIN pairs p ON p.lti_user_id = r.member)
SELECT lti_user_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM pairs WHERE lti_user_id = reach.lti_user_id) AS links
FROM reach GROUP BY lti_user_id"""
