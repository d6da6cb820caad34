"""Explicit schemas for the shop's tables, and column sets shared between pipeline stages."""

PURCHASES = "t_dat date, customer_id string, article_id bigint, price double, sales_channel_id int"

SHOPPERS = """
    customer_id string, fn double, active double, club_member_status string,
    fashion_news_frequency string, age double, postal_code string
"""

ARTICLES = """
    article_id bigint, product_code bigint, prod_name string,
    product_type_no int, product_type_name string, product_group_name string,
    graphical_appearance_no int, graphical_appearance_name string,
    colour_group_code int, colour_group_name string,
    perceived_colour_value_id int, perceived_colour_value_name string,
    perceived_colour_master_id int, perceived_colour_master_name string,
    department_no int, department_name string, index_code string, index_name string,
    index_group_no int, index_group_name string, section_no int, section_name string,
    garment_group_no int, garment_group_name string, detail_desc string
"""

SUBMISSION_LIST = "customer_id string, prediction string"

ARTICLE_VECTORS = "article_id bigint, tower_vec array<float>, deep_vec array<float>, image_vec array<float>"
SHOPPER_VECTORS = "customer_id string, tower_vec array<float>, deep_vec array<float>"

CANDIDATE_FEED = (
    "customer_id string, article_id bigint, method string, score double, week int"
)

SCORES = "customer_id string, article_id bigint, score float"
SCORE_FEED = f"{SCORES}, model string, week int"

PAIR_KEYS = ("customer_id", "article_id")
CANDIDATE_COLUMNS = (*PAIR_KEYS, "method", "score")

# Embedding families shared by customers and articles, and the dimension of each vector column.
VECTOR_FAMILIES = ("tower", "deep")
VECTOR_SIZES = {"tower_vec": 128, "deep_vec": 128, "image_vec": 512}

# External retrieval methods whose scores become feature columns.
FEED_METHODS = ("browsed", "wishlist", "lookalike", "campaign", "clearance")
