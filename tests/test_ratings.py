import math
import random
from sparkwright.sources.reviews import classify_reviews, parse_reviews

# Made-up reviews: user, product, rating.
REVIEWS = [("u1", "p1", 5.0), ("u1", "p2", 3.0), ("u1", "p3", 1.0), ("u2", "p1", 2.0), ("u2", "p4", 4.0),
           ("u3", "p5", 4.0), ("u4", "p6", 5.0), ("u4", "p3", 3.0)]


def reviews_df(spark, rows):
    data = [(i, p, u, r) for i, (u, p, r) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, product_id string, user_id string, rating double")


def test_review_parser(spark, lines):
    # Made-up review lines covering the accepted and rejected shapes.
    texts = ["p,u,4.0", "p,u,4.0,1,x", "p,u", "p,u,x,1", "", "   ", "p,u, 4.5 ,17", "p,u,NaN", "P ,u,4\r",
             "ProductID,UserID,Rating,Timestamp", "p,u,,", "p,u,1e1,12.5"]
    rows = {r["line_id"]: r for r in classify_reviews(lines(texts)).collect()}
    reasons = [rows[i + 1]["reason"] for i in range(len(texts))]
    assert reasons == [None, None, "too_few_fields", "bad_rating", "empty", "empty", None, None, None,
                       "bad_rating", "too_few_fields", None]
    assert rows[7]["rating"] == 4.5 and rows[7]["review_time"] is not None
    assert rows[2]["review_time"] is not None and rows[12]["review_time"] is None
    assert rows[9]["product_id"] == "P " and rows[9]["rating"] == 4.0
    assert parse_reviews(lines(texts)).count() == 6
