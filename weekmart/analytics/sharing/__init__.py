"""Groups of learners who keep solving the same tasks at nearly the same time.

Listing everyone who solved a task in the same minute is quadratic when a class sits an exam together.
The search here is exact, yet no row ever stands for a pair of learners:

1. Solves with nobody close by are set aside, and so are learners with too few solves left.
2. Learners who are close to exactly the same solves are twins. They count as one, with a weight.
3. Each learner seeks partners in the cheaper of two ways: at the places of their quietest solves, or of
   two solves at once, which even a crowd rarely shares by chance.
4. A crowded place is cut into blocks, and ``blocks`` compares two of them at a time. A first pass counts each
   learner's links and labels them by their least partner. A second finds the links between labels.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from weekmart.analytics.pace import filter_timed_attempts
from weekmart.analytics.sharing.blocks import count_partners, find_label_edges
from weekmart.analytics.tasks import filter_task_attempts
from weekmart.functions.flags import is_correct, is_submit
from weekmart.functions.times import to_microseconds
from weekmart.operators.graphs import connected_components
from weekmart.scratch import Workspace, materialize

CLOSE_ENOUGH = timedelta(seconds=60)
TASKS_FOR_A_LINK = 3

# The mean number of learners in a block. It sizes tasks and does not change the result.
BLOCK_LEARNERS = 2_000

_CELL = ("place", "seeker_block", "other_block")


def answer_sharing_groups(
    raw: DataFrame,
    within: timedelta = CLOSE_ENOUGH,
    min_tasks: int = TASKS_FOR_A_LINK,
    block_learners: int = BLOCK_LEARNERS,
) -> DataFrame:
    """Each linked learner with their group, its size, and their number of direct ``links``.

    Two learners are linked if they first solved at least ``min_tasks`` tasks at most ``within`` apart. A
    group is everyone joined by a chain of links, and is named after its least user.
    """
    if min_tasks < 2:
        raise ValueError("a link needs at least two tasks")
    reach = within // timedelta(microseconds=1)
    with Workspace(raw.sparkSession) as work:
        members = work.store(
            _find_candidate_learners(raw, reach, min_tasks, work), "members"
        )
        least = min_by(
            struct(col("lti_user_id").alias("node"), "solves", "is_direct"),
            "lti_user_id",
        )
        nodes = members.groupBy("fingerprint").agg(
            least.alias("least"), count("*").alias("twins")
        )
        nodes = work.store(nodes.select("fingerprint", "twins", "least.*"), "nodes")
        partners, edges = _compute_degrees_and_edges(
            nodes.drop("fingerprint"), reach, min_tasks, block_learners, work
        )

        linked = work.store(
            nodes.select("fingerprint", "node", "twins")
            .join(partners, "node", "left")
            .withColumn("links", zeroifnull("partners") + col("twins") - 1)
            .filter(col("links") > 0)
            .join(connected_components(edges), "node", "left")
            .withColumn("component", coalesce("component", "node")),
            "linked",
        )
        groups = linked.groupBy("component").agg(
            F.min("node").alias("group_id"), F.sum("twins").alias("group_size")
        )
        grouped = work.store(
            linked.join(work.store(groups, "groups"), "component"), "grouped"
        )
        learners = members.join(grouped, "fingerprint").select(
            "lti_user_id", "group_id", "group_size", "links"
        )
        return materialize(learners, "sharing-groups")


def _find_candidate_learners(
    raw: DataFrame, reach: int, min_tasks: int, work: Workspace
) -> DataFrame:
    """Per learner who could be linked, the first ``solves`` that have company, from the quietest on."""
    first_solves = work.store(
        filter_task_attempts(
            filter_timed_attempts(raw).filter(is_submit() & is_correct())
        )
        .groupBy("lti_user_id", "task")
        .agg(to_microseconds(F.min("created_at")).alias("micros"))
        .withColumn("cell", _time_bucket_index(col("micros"), reach)),
        "solves",
    )
    adjacent = explode(array(*(col("cell") + offset for offset in (-1, 0, 1)))).alias(
        "cell"
    )
    crowds = (
        first_solves.select("task", "micros", col("cell").alias("own_cell"), adjacent)
        .groupBy("task", "cell")
        .agg(
            count("*").alias("crowd"),
            (F.max("micros") - F.min("micros") <= reach).alias("is_all_close"),
            bool_or(col("cell") == col("own_cell")).alias("is_used"),
        )
        .filter("is_used AND crowd > 1")
    )
    # Where the whole crowd around a cell is close together, the exact time of a solve in it makes no difference.
    moment = when(~col("is_all_close"), col("micros"))
    digests = [bit_xor(xxhash64(lit(seed), "task", "cell", moment)) for seed in (1, 2)]
    learner = Window.partitionBy("lti_user_id")
    direct_cost = F.sum(
        when(
            _in_filter_prefix(col("quietness"), col("count"), 1, min_tasks),
            col("crowd"),
        )
    )
    return (
        first_solves.join(work.store(crowds, "crowds"), ["task", "cell"])
        .withColumn("quietness", row_number().over(learner.orderBy("crowd", "task")))
        .withColumn("count", count("*").over(learner))
        .filter(col("count") >= min_tasks)
        .groupBy("lti_user_id")
        .agg(
            struct(*digests).alias("fingerprint"),
            sort_array(collect_list(struct("quietness", "task", "micros"))).alias(
                "solves"
            ),
            (direct_cost <= count("*") * count("*")).alias("is_direct"),
        )
    )


def _in_filter_prefix(
    quietness: Column, solves: Column, matches: int, min_tasks: int
) -> Column:
    """Marks the fewest, quietest solves of a learner among which any link has ``matches`` of its tasks."""
    return quietness <= solves - min_tasks + matches


def _time_bucket_index(micros: Column, width: int) -> Column:
    return call_function("div", micros - pmod(micros, lit(width)), lit(width))


def _compute_degrees_and_edges(
    nodes: DataFrame, reach: int, min_tasks: int, block_learners: int, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Each linked ``node``'s number of ``partners``, and a few edges with the same components as all links."""
    visits = _generate_blocking_keys(nodes, reach, min_tasks)
    is_seeker = col("is_seeker")
    places = (
        visits.groupBy("place")
        .agg(
            ceil(count_if(is_seeker) / block_learners).alias("seeker_blocks"),
            ceil(count_if(~is_seeker) / block_learners).alias("other_blocks"),
            (F.min(xxhash64("node")) != F.max(xxhash64("node"))).alias("is_shared"),
        )
        .filter("is_shared AND seeker_blocks > 0 AND other_blocks > 0")
    )
    visits = work.store(visits.join(work.store(places, "places"), "place"), "visits")
    (rows,) = visits.agg(zeroifnull(F.sum(_block_count_for_role(~is_seeker)))).first()
    tasks = max(
        nodes.sparkSession.sparkContext.defaultParallelism,
        rows // (64 * BLOCK_LEARNERS),
    )

    partners = work.store(
        _group_by_block_pair(visits.join(nodes, "node"), tasks)
        .applyInArrow(
            lambda cell: count_partners(cell, reach, min_tasks),
            "node string, partners long, label string",
        )
        .groupBy("node")
        .agg(
            F.sum("partners").alias("partners"),
            F.least("node", F.min("label")).alias("label"),
        ),
        "partners",
    )
    labels = partners.drop("partners")
    between_labels = _group_by_block_pair(
        visits.join(nodes.join(labels, "node"), "node"), tasks
    ).applyInArrow(
        lambda cell: find_label_edges(cell, reach, min_tasks),
        "source string, target string",
    )
    return partners.drop("label"), between_labels.distinct().union(labels)


def _generate_blocking_keys(nodes: DataFrame, reach: int, min_tasks: int) -> DataFrame:
    """The places at which each node seeks partners, and those at which it can be found.

    A ``place`` is one or two tasks, each with a span of time. Spans are twice as wide as the reach, so whatever
    is close to a time lies in one of two. Only learners with few solves for their crowds go by two tasks.
    """

    def visit(learners: DataFrame, solves: list[str], is_seeker: bool) -> DataFrame:
        for solve in solves:
            micros = col(solve)["micros"]
            first_span = _time_bucket_index(micros - reach, 2 * reach)
            spans = (
                array(first_span, first_span + 1)
                if is_seeker
                else array(_time_bucket_index(micros, 2 * reach))
            )
            is_needed = _in_filter_prefix(
                col(solve)["quietness"], size("solves"), len(solves), min_tasks
            )
            learners = learners.filter(is_needed | (not is_seeker)).withColumn(
                f"{solve}_span", explode(spans)
            )
        parts = [
            part
            for solve in solves
            for part in (col(solve)["task"], col(f"{solve}_span"))
        ]
        return learners.select(
            "node",
            # No task holds an ampersand, so different places have different names.
            concat_ws("&", *parts).alias("place"),
            lit(is_seeker).alias("is_seeker"),
            array(*(col(solve)["quietness"] for solve in solves)).alias("own"),
        )

    singly = nodes.withColumn("one", explode("solves"))
    in_twos = (
        singly.filter(~col("is_direct"))
        .withColumn("two", explode("solves"))
        .filter("one.task < two.task")
    )
    return (
        visit(singly.filter("is_direct"), ["one"], is_seeker=True)
        .union(visit(singly, ["one"], is_seeker=False))
        .union(visit(in_twos, ["one", "two"], is_seeker=True))
        .union(visit(in_twos, ["one", "two"], is_seeker=False))
    )


def _block_count_for_role(seekers: Column) -> Column:
    return when(seekers, col("seeker_blocks")).otherwise(col("other_blocks"))


def _group_by_block_pair(visits: DataFrame, tasks: int) -> GroupedData:
    """A group for every block of a place's seekers with every block of its others."""
    is_seeker = col("is_seeker")
    facing = col("facing")
    block = pmod(xxhash64("node"), _block_count_for_role(is_seeker))
    return (
        visits.withColumn(
            "facing", explode(sequence(lit(0), _block_count_for_role(~is_seeker) - 1))
        )
        .withColumn("seeker_block", when(is_seeker, block).otherwise(facing))
        .withColumn("other_block", when(is_seeker, facing).otherwise(block))
        .repartition(tasks, *_CELL)
        .groupBy(*_CELL)
    )
