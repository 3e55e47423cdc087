-- An expression over the tracked columns of the enclosing query.
md5(
    coalesce(length(stars::VARCHAR) || ':' || stars, '~')
    || coalesce(length(description) || ':' || description, '~')
    || coalesce(length(language) || ':' || language, '~')
    || coalesce(length(topic) || ':' || topic, '~')
)
