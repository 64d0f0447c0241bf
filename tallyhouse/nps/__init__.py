"""Net promoter score (NPS): load survey answers with primary key validation and score them."""
