"""moodlens: sentiment analysis of short posts on Spark.

The package labels posts with two independent scorers -- a polarity-lexicon
sentence scorer and a TF-IDF multinomial Naive Bayes classifier trained on a
labelled sentence corpus -- and reports on posts, tags, authors and time, in
batch and with Structured Streaming.

Layout:
  functions/  column expressions (tags, cleaning, tokens, dates)
  sources/    readers for posts and the labelled corpus, with declared schemas
  operators/  DataFrame -> DataFrame building blocks (features, classifier,
              sentence scoring, tag statistics, profiles)
  plans/      end-to-end jobs composed from the operators
  streaming/  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
