"""Common web page boilerplate phrases, by language."""

from typing import NamedTuple


class Phrases(NamedTuple):
    """Boilerplate for one language: UI ``labels``, and ``notices`` from legal footers, banners and placeholders."""

    labels: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()


PHRASES = {
    "en": Phrases(
        (
            "home",
            "menu",
            "search",
            "next",
            "previous",
            "back to top",
            "skip to content",
            "skip to main content",
            "log in",
            "login",
            "sign in",
            "sign up",
            "read more",
            "share",
            "share this",
            "print",
        ),
        (
            "all rights reserved",
            "privacy policy",
            "cookie policy",
            "terms of use",
            "terms of service",
            "uses cookies",
            "use cookies",
            "enable javascript",
            "subscribe to our newsletter",
            "lorem ipsum",
        ),
    ),
    "de": Phrases(
        (
            "startseite",
            "menü",
            "suche",
            "weiter",
            "zurück",
            "nach oben",
            "zum inhalt springen",
            "anmelden",
            "registrieren",
            "weiterlesen",
            "mehr erfahren",
            "teilen",
            "drucken",
            "impressum",
        ),
        (
            "alle rechte vorbehalten",
            "datenschutzerklärung",
            "cookie-richtlinie",
            "nutzungsbedingungen",
            "verwendet cookies",
            "verwenden cookies",
            "javascript aktivieren",
            "newsletter abonnieren",
        ),
    ),
    "es": Phrases(
        (
            "inicio",
            "menú",
            "buscar",
            "siguiente",
            "anterior",
            "volver arriba",
            "saltar al contenido",
            "iniciar sesión",
            "registrarse",
            "leer más",
            "compartir",
            "imprimir",
            "aviso legal",
        ),
        (
            "todos los derechos reservados",
            "política de privacidad",
            "política de cookies",
            "términos de uso",
            "utiliza cookies",
            "utilizamos cookies",
            "activa javascript",
            "suscríbete a nuestro boletín",
        ),
    ),
    "fr": Phrases(
        (
            "accueil",
            "menu",
            "rechercher",
            "suivant",
            "précédent",
            "haut de page",
            "aller au contenu",
            "se connecter",
            "connexion",
            "inscription",
            "lire la suite",
            "partager",
            "imprimer",
            "mentions légales",
        ),
        (
            "tous droits réservés",
            "politique de confidentialité",
            "politique de cookies",
            "conditions générales",
            "utilise des cookies",
            "utilisons des cookies",
            "activer javascript",
            "abonnez-vous à notre newsletter",
        ),
    ),
}

# Language-independent labels of social share buttons.
SHARE_TARGETS = (
    "e-mail",
    "email",
    "facebook",
    "instagram",
    "linkedin",
    "mastodon",
    "pinterest",
    "reddit",
    "telegram",
    "tiktok",
    "tumblr",
    "twitter",
    "whatsapp",
    "youtube",
)
