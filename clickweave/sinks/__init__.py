"""Writers: rolling text files, SQL tables, key-value hashes, search indexes, topics.

Transports that need a client library or connector (JDBC driver, Redis,
Elasticsearch, Kafka) take it from the caller; each sink also has a
file-backed form with the same semantics, which is what runs without a
server.
"""
