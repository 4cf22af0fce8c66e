SELECT _id AS document_id, _index AS origin_index, _version AS doc_version, _source AS doc_source,
       count(DISTINCT _index) OVER (PARTITION BY _id) AS n_origins
FROM index_docs
WHERE starts_with(_index, 'catalog-')
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _version DESC, _index DESC) = 1
