(latitude BETWEEN 8.5 AND 23.5 AND longitude BETWEEN 102 AND 109.5)
