"""hirescope: Spark-native analytics over scraped job adverts.

The library turns raw job-advert exports (postings, skill lists and advert
summaries) into one wide serving table and answers the questions a hiring
dashboard asks of it: which skills and companies lead for a job title, how a
company's postings look, how clean the raw inputs are, and how searches and
new exports change the picture over time.  Every job is a lazy Spark
DataFrame plan, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
