"""Load strength-training exports of many users and analyse them with Apache Spark."""
