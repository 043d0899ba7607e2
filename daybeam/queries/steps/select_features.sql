-- uses: model_features
SELECT * EXCLUDE (dataset, fact) FROM model_features WHERE dataset = 'score'
