"""DataFrame -> DataFrame operators: pages, ratings, matching, sales, hardware, posts and text."""
