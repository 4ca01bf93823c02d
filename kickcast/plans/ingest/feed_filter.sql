SELECT * FROM sport_feeds WHERE feed_group ILIKE 'soccer%'
