"""Reports on the heroes and their friendship graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.analytics import heroes
from trendspark.functions.text import drop_last_character
from trendspark.graph import (
    betweenness,
    centrality,
    cohesion,
    similarity,
    strangers,
    traversal,
)
from trendspark.graph.network import Graph
from trendspark.models.link_prediction import LinkModel
from trendspark.plans.common import store
from trendspark.scratch import materialize, new_folder, tidy
from trendspark.sources.lines import read_lines
from trendspark.sources.replay import export_lines
from trendspark.sources.tables import read_table

_NAMES = """
names AS (
    SELECT *, trim(string_split(line, '"')[1], ' ') AS hero_id,
        trim(string_split(line, '"')[2], ' ') AS hero_name
    FROM hero_names
)"""

_LISTINGS = """
lines AS (SELECT [id FOR id IN string_split(line, ' ') IF id <> ''] AS ids FROM hero_graph),
listed AS (SELECT ids[1] AS hero_id, unnest(ids[2:]) AS friend_id FROM lines)"""

_GRAPH = f"""
{_LISTINGS},
links AS MATERIALIZED (
    FROM (FROM listed UNION SELECT friend_id, hero_id FROM listed) WHERE hero_id <> friend_id
),
heroes AS MATERIALIZED (
    SELECT hero_id, count(friend_id) AS friends
    FROM (SELECT DISTINCT unnest(ids) AS hero_id FROM lines) LEFT JOIN links USING (hero_id)
    GROUP BY hero_id
)"""

_MUTUAL = """
mutual AS (
    SELECT a.hero_id, b.hero_id AS friend_id, count(*) AS shared
    FROM links AS a JOIN links AS b ON a.friend_id = b.friend_id AND a.hero_id <> b.hero_id
    GROUP BY a.hero_id, b.hero_id
)"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hero_graph", spread=True)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return heroes.listed_pairs(_lines(spark, data_dir))


def _graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.from_pairs(_pairs(spark, data_dir))


def hero_named_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all named heroes by descending friend count and store the result."""
    graph, names = (
        read_table(spark, data_dir, table) for table in ("hero_graph", "hero_names")
    )
    return store(
        heroes.named_ranking(graph, names).orderBy(heroes.popularity_order()), "ranking"
    )


HERO_NAMED_RANKING_SQL = f"""
WITH {_NAMES},
totals AS (
    SELECT split_part(line, ' ', 1) AS hero_id,
        sum(len(string_split(line, ' ')) - 1)::BIGINT AS total_friends
    FROM hero_graph WHERE line IS NOT NULL GROUP BY hero_id
)
SELECT hero_id, total_friends, hero_name, rank() OVER (ORDER BY total_friends DESC) AS place
FROM totals JOIN names USING (hero_id)
"""


def hero_most_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 heroes by friend count, reading adjacency lists and names as text files."""
    graph_path, names_path = (
        export_lines(
            read_table(spark, data_dir, table), "line", new_folder(spark, table)
        )
        for table in ("hero_graph", "hero_names")
    )
    return heroes.most_popular(
        read_lines(spark, graph_path), read_lines(spark, names_path)
    )


HERO_MOST_POPULAR_SQL = f"""
SELECT hero_id, total_friends, hero_name FROM ({HERO_NAMED_RANKING_SQL})
ORDER BY total_friends DESC, hero_id, hero_name NULLS FIRST LIMIT 10
"""


def hero_friend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's raw friend count and a cleaned count that ignores extra spaces."""
    return heroes.friend_totals(_lines(spark, data_dir))


HERO_FRIEND_TOTALS_SQL = f"""
WITH {_LISTINGS},
literal AS (
    SELECT ids[1] AS hero_id, sum(len(ids) - 1)::BIGINT AS literal_friends
    FROM (SELECT string_split(line, ' ') AS ids FROM hero_graph WHERE line IS NOT NULL) GROUP BY ALL
),
clean AS (
    SELECT ids[1] AS hero_id, sum(len(ids) - 1)::BIGINT AS clean_friends
    FROM lines WHERE len(ids) > 0 GROUP BY ALL
)
SELECT hero_id, literal_friends, clean_friends FROM literal FULL JOIN clean USING (hero_id)
"""


def hero_name_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quoted hero names and store them as a lookup table, retaining malformed lines."""
    names = heroes.parse_names(read_table(spark, data_dir, "hero_names"))
    truncated_line = drop_last_character(F.col("line"))
    return store(names.withColumn("chopped", truncated_line).drop("line"), "names")


HERO_NAME_PARSE_SQL = f"""
WITH {_NAMES}
SELECT line_id, hero_id, hero_name, left(line, -1) AS chopped FROM names
"""


def hero_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the adjacency lists to a table of distinct undirected edges and store it."""
    return store(heroes.friendships(_lines(spark, data_dir)), "friendships")


HERO_EDGE_TABLE_SQL = f"""
WITH {_LISTINGS}
SELECT least(hero_id, friend_id) AS hero_a, greatest(hero_id, friend_id) AS hero_b,
    count(*) AS listings, count(DISTINCT hero_id) = 2 AS both_ways
FROM listed WHERE hero_id <> friend_id GROUP BY ALL
"""


@tidy
def hero_graph_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues that would misrank, drop or duplicate heroes in the ranking."""
    return heroes.audit_heroes(
        _lines(spark, data_dir), read_table(spark, data_dir, "hero_names")
    )


HERO_GRAPH_AUDIT_SQL = f"""
WITH {_GRAPH}, {_NAMES},
named AS (SELECT hero_id FROM names WHERE hero_id <> '' AND hero_name <> '')
SELECT *, 'no_line' AS problem
FROM (SELECT hero_id FROM heroes EXCEPT SELECT ids[1] FROM lines)
UNION SELECT hero_id, 'self_link' FROM listed WHERE hero_id = friend_id
UNION SELECT hero_id, 'repeated_friend' FROM listed
    WHERE hero_id <> friend_id GROUP BY hero_id, friend_id HAVING count(*) > 1
UNION SELECT hero_id, 'one_way' FROM (FROM listed EXCEPT SELECT friend_id, hero_id FROM listed)
UNION SELECT hero_id, 'no_name' FROM heroes ANTI JOIN named USING (hero_id)
UNION SELECT hero_id, 'many_names' FROM named GROUP BY hero_id HAVING count(*) > 1
UNION SELECT hero_id, 'unused_name' FROM named ANTI JOIN heroes USING (hero_id)
"""


def hero_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution: the number of heroes per distinct friend count."""
    return heroes.degree_histogram(_lines(spark, data_dir))


HERO_DEGREE_HISTOGRAM_SQL = f"""
WITH {_GRAPH}
SELECT friends, count(*) AS hero_count,
    sum(count(*)) OVER (ORDER BY friends DESC) / sum(count(*)) OVER () AS share_at_least
FROM heroes GROUP BY friends
"""


@tidy
def hero_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's triangle count and local clustering coefficient."""
    return cohesion.count_triangles(_graph(spark, data_dir))


HERO_TRIANGLES_SQL = f"""
WITH {_GRAPH}, {_MUTUAL}
SELECT hero_id, friends, coalesce(sum(shared) // 2, 0)::BIGINT AS triangles,
    coalesce(sum(shared) / friends / (friends - 1), 0) AS clustering
FROM heroes LEFT JOIN (FROM mutual JOIN links USING (hero_id, friend_id)) USING (hero_id)
GROUP BY hero_id, friends
"""


@tidy
def hero_friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five new friends for each hero, ranked by mutual friend count."""
    return strangers.friend_suggestions(_graph(spark, data_dir))


HERO_FRIEND_SUGGESTIONS_SQL = f"""
WITH {_GRAPH}, {_MUTUAL}
SELECT hero_id,
    row_number() OVER (PARTITION BY hero_id ORDER BY shared DESC, friend_id)::INT AS place,
    friend_id AS suggested_id, shared AS mutual_friends
FROM mutual ANTI JOIN links USING (hero_id, friend_id) WHERE shared >= 2 QUALIFY place <= 5
"""


@tidy
def hero_similar_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of heroes whose friend sets have high Jaccard similarity."""
    return similarity.find_similar_neighbourhoods(_graph(spark, data_dir))


HERO_SIMILAR_CIRCLES_SQL = f"""
WITH {_GRAPH}, {_MUTUAL}
SELECT a.hero_id AS hero_a, b.hero_id AS hero_b, shared AS shared_friends,
    shared / (a.friends + b.friends - shared) AS similarity
FROM mutual JOIN heroes AS a ON a.hero_id = mutual.hero_id JOIN heroes AS b ON b.hero_id = friend_id
WHERE hero_a < hero_b AND least(a.friends, b.friends) >= 5 AND similarity >= 0.6
"""


@tidy
def hero_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's shortest-path distance and next hop to the highest-degree hero."""
    return traversal.separation(_graph(spark, data_dir))


HERO_SEPARATION_SQL = f"""
WITH RECURSIVE {_GRAPH},
reached(hero_id, distance, via_id) USING KEY (hero_id) AS (
    (SELECT hero_id, 0, NULL::VARCHAR FROM heroes ORDER BY friends DESC, hero_id LIMIT 1)
    UNION ALL
    SELECT friend_id, min(distance) + 1, min(hero_id) FROM reached JOIN links USING (hero_id)
    WHERE friend_id NOT IN (SELECT hero_id FROM recurring.reached) GROUP BY friend_id
)
SELECT hero_id, distance, via_id FROM heroes LEFT JOIN reached USING (hero_id)
"""


@tidy
def hero_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return traversal.components(_graph(spark, data_dir))


HERO_COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH},
labels(hero_id, component_id) USING KEY (hero_id) AS (
    SELECT hero_id, hero_id FROM heroes
    UNION ALL
    SELECT friend_id, min(changed.component_id)
    FROM labels AS changed JOIN links USING (hero_id)
    JOIN recurring.labels AS held ON held.hero_id = friend_id
    WHERE changed.component_id < held.component_id GROUP BY friend_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
"""


@tidy
def hero_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the friendship graph using label propagation."""
    return cohesion.detect_communities(_graph(spark, data_dir))


_LABEL_STEPS = ",".join(f"""
step_{step} AS (
    SELECT circles.hero_id, label
    FROM circles JOIN step_{step - 1} AS voter ON voter.hero_id = friend_id
    GROUP BY circles.hero_id, label
    QUALIFY row_number() OVER (PARTITION BY circles.hero_id ORDER BY count(*) DESC, label) = 1
)""" for step in range(1, 11))

HERO_COMMUNITIES_SQL = f"""
WITH {_GRAPH},
circles AS MATERIALIZED (FROM links UNION ALL SELECT hero_id, hero_id FROM heroes),
step_0 AS (SELECT hero_id, hero_id AS label FROM heroes),
{_LABEL_STEPS}
SELECT hero_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM step_10
"""


@tidy
def hero_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's PageRank score."""
    return centrality.pagerank(_graph(spark, data_dir))


@tidy
def hero_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's core number in the k-core decomposition of the graph."""
    return cohesion.core_numbers(_graph(spark, data_dir))


@tidy
def hero_closeness_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hero's closeness centrality."""
    return centrality.closeness(_graph(spark, data_dir))


@tidy
def hero_betweenness_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hero's betweenness centrality."""
    graph = Graph.from_pairs(_pairs(spark, data_dir), betweenness.SEARCH_SHARD_SIZE)
    return betweenness.path_shares(graph)


@tidy
def hero_link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a link prediction model and return each hero's five most likely missing edges."""
    edges = materialize(_pairs(spark, data_dir))
    return LinkModel.fit(edges).predict(Graph.from_pairs(edges))
